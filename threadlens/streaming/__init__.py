"""Structured Streaming: topic sources and sinks, the speed-layer fold into keyed
latest tables, and stateful change feeds."""
