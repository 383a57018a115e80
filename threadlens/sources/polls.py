"""Landed polls of the forum API, flattened to question and answer records.

A post poll holds the newest-posts listing: ``{kind, data: {children: [{kind: 't3',
data: {id, title, selftext, score, created_utc}}]}}``. A thread poll holds a JSON array
``[post listing, comment listing]`` and only the comment listing's direct children are
answers; nested replies are not. Bodies that are not complete JSON yield no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens import schemas
from threadlens.functions.strict_json import complete_json
from threadlens.functions.text import compose_text
from threadlens.functions.times import epoch_seconds_to_iso

# Bodies of removed comments.
TOMBSTONES = ("[deleted]", "[removed]")


def flatten_posts(polls: DataFrame) -> DataFrame:
    """One question record per listed post: poll_id, position, polled_at, id, text,
    votes, timestamp, datetime. Children without id are kept with id NULL."""
    listing = F.from_json("body", schemas.POST_LISTING, {"mode": "PERMISSIVE"})
    children = polls.where(complete_json(F.col("body")).isNotNull()).select(
        "poll_id", "polled_at", F.posexplode(listing["data"]["children"]).alias("position", "c")
    )
    d = F.col("c.data")
    return children.select(
        "poll_id",
        F.col("position").cast("int").alias("position"),
        "polled_at",
        d["id"].alias("id"),
        compose_text(d["title"], d["selftext"]).alias("text"),
        d["score"].alias("votes"),
        d["created_utc"].alias("timestamp"),
        epoch_seconds_to_iso(d["created_utc"]).alias("datetime"),
    )


def flatten_comments(polls: DataFrame) -> DataFrame:
    """One answer record per live top-level comment: poll_id, fetched_at, q_id,
    answer_id, text, votes. Comments without id or body and tombstones are skipped."""
    thread = F.from_json("body", schemas.THREAD, {"mode": "PERMISSIVE"})
    comments = F.get(thread, 1)["data"]["children"]
    whole = polls.where(F.schema_of_variant(complete_json(F.col("body"))).startswith("ARRAY"))
    rows = whole.select("poll_id", "fetched_at", "post_id", F.explode(comments).alias("c"))
    d = F.col("c.data")
    live = (
        d["id"].isNotNull()
        & (d["id"] != F.lit(""))
        & d["body"].isNotNull()
        & ~d["body"].isin(*TOMBSTONES)
    )
    return rows.where(live).select(
        "poll_id",
        "fetched_at",
        F.col("post_id").alias("q_id"),
        d["id"].alias("answer_id"),
        d["body"].alias("text"),
        d["score"].alias("votes"),
    )
