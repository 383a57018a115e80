"""A small causal self-attention model over ranked tokens, in numpy.

Tokens are ranks: 0 marks the end of a text, and also stands for everything before its
beginning. One attention head looks at the ``CONTEXT`` tokens before a block and at the
block up to the current token. The token before the current one is added directly. A
chance is a product of two softmaxes, over groups of 64 ranks and inside a group, so its
cost grows with the square root of the vocabulary.

``windows`` are rows of ``WINDOW`` ranks: context, one block of inputs, and the token
after it. Each row predicts its last ``BLOCK`` tokens, so rows that overlap by the context
predict every token of a text once. In windows to learn from, -1 fills the places after the
end of a text.
"""

from __future__ import annotations

import numpy as np

CONTEXT, BLOCK = 32, 32
SPAN = CONTEXT + BLOCK
WINDOW = SPAN + 1
SIZE, HEAD, HIDDEN, GROUP = 24, 12, 48, 64

#: Windows worked on at once: their attention matrices fit a core's cache.
ROWS = 32

Parameters = dict[str, np.ndarray]

#: Keeps a total of chances that are all about 0 from being 0.
_TINY = np.float32(1e-30)

_DISTANCE = np.arange(BLOCK)[:, None] + CONTEXT - np.arange(SPAN)
_SEEN = _DISTANCE >= 0
_DISTANCE = np.where(_SEEN, _DISTANCE, 0)


def start(shares: np.ndarray, seed: int = 0) -> Parameters:
    """Parameters before any learning: every rank has about its share of all tokens."""
    draw = np.random.default_rng(seed)
    normal = lambda *shape, by=1.0: (draw.standard_normal(shape) * by / np.sqrt(shape[-2])).astype(np.float32)
    groups = -(-len(shares) // GROUP)
    inside = np.zeros(groups * GROUP)
    inside[: len(shares)] = shares
    inside = inside.reshape(groups, GROUP)
    total = np.maximum(inside.sum(axis=1, keepdims=True), 1e-12)
    wide = np.sqrt(len(shares)) * 0.3
    return {
        "own": normal(len(shares), SIZE, by=wide),
        "before": normal(len(shares), SIZE, by=wide * 0.3),
        "query": normal(SIZE, HEAD),
        "key": normal(SIZE, HEAD),
        "value": normal(SIZE, HEAD),
        "distance": -0.05 * np.arange(SPAN, dtype=np.float32),
        "mix": normal(HEAD, SIZE, by=0.3),
        "up": normal(SIZE, HIDDEN),
        "up_level": np.zeros(HIDDEN, np.float32),
        "down": normal(HIDDEN, SIZE, by=0.3),
        "group": normal(SIZE, groups, by=0.1),
        "group_level": np.log(total[:, 0]).astype(np.float32),
        "member": normal(groups, SIZE, GROUP, by=0.1),
        "member_level": np.log(np.maximum(inside / total, 1e-12)).astype(np.float32),
    }


def _mask(p: Parameters) -> np.ndarray:
    """What is added to attention: a learned term by distance; later tokens are out of sight."""
    return np.where(_SEEN, p["distance"][_DISTANCE], np.float32(-1e9))


def _exp(x: np.ndarray, most: int) -> np.ndarray:
    """``x`` replaced by its exponentials; what is above ``most`` counts as ``most``."""
    if x.max(initial=0) > most:
        np.minimum(x, most, out=x)
    return np.exp(x, out=x)


def _take(table: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    return np.take(table, ranks, axis=0, mode="clip")


def _by_group(groups: np.ndarray, count: int):
    """An order that puts equal groups together, and where each one begins in it."""
    order = np.argsort(groups.astype(np.uint8), kind="stable")
    return order, np.searchsorted(groups[order], np.arange(count + 1))


def _choice(state: np.ndarray, target: np.ndarray, weights: np.ndarray, level: np.ndarray, back: np.ndarray):
    """Loss of choosing ``target`` by a softmax, and derivatives of weights and level.

    Those of ``state`` are added to ``back``. Rows are divided by their total where they are
    narrow, not where they are as wide as the choice."""
    chance = state @ weights
    chance += level
    total = _exp(chance, 80) @ np.ones(len(level), state.dtype) + _TINY
    rows = np.arange(len(target))
    own = chance[rows, target]
    chance[rows, target] -= total
    part = 1 / total
    back += (chance @ weights.T) * part[:, None]
    return np.log(total / np.maximum(own, _TINY)).sum(), (state * part[:, None]).T @ chance, part @ chance


def gradients(p: Parameters, windows: np.ndarray) -> tuple[float, Parameters]:
    """Mean negative log chance of the predicted tokens, and its derivatives."""
    count, kind = len(windows), p["own"].dtype.type
    seen = np.maximum(windows[:, :-1], 0)
    now, last = seen[:, CONTEXT:], seen[:, CONTEXT - 1 : -1]
    target = windows[:, CONTEXT + 1 :].ravel()
    g = {name: np.zeros_like(x) for name, x in p.items()}

    # What depends on single tokens only is computed once for each rank.
    to_query = p["query"] * kind(HEAD**-0.5)
    to_heard = np.concatenate([p["key"], p["value"]], axis=1)
    queries, heard_of, mask = p["own"] @ to_query, p["own"] @ to_heard, _mask(p)
    state, kept = np.empty((count * BLOCK, SIZE), kind), []
    for k in range(0, count, ROWS):
        query, heard = _take(queries, now[k : k + ROWS]), _take(heard_of, seen[k : k + ROWS])
        attention = query @ heard[..., :HEAD].swapaxes(1, 2)
        attention += mask
        part = 1 / (_exp(attention, 60) @ np.ones(SPAN, kind) + _TINY)[..., None]
        mixed = attention @ heard[..., HEAD:]
        mixed *= part
        level = mixed.reshape(-1, HEAD) @ p["mix"]
        level += _take(p["own"], now[k : k + ROWS].ravel())
        level += _take(p["before"], last[k : k + ROWS].ravel())
        active = level @ p["up"]
        active += p["up_level"]
        np.maximum(active, 0, out=active)
        state[k * BLOCK : (k + ROWS) * BLOCK] = level + active @ p["down"]
        kept.append((query, heard, attention, part, mixed, level, active))

    groups = len(p["member"])
    order, begins = _by_group(np.where(target < 0, groups, target // GROUP), groups)
    known = order[: begins[-1]]
    group, member = np.divmod(target[known], GROUP)
    of_known = state[known]
    back, loss = np.zeros_like(of_known), 0.0
    for k in range(0, len(known), ROWS * BLOCK):
        at = slice(k, k + ROWS * BLOCK)
        own, weights, level = _choice(of_known[at], group[at], p["group"], p["group_level"], back[at])
        loss, g["group"], g["group_level"] = loss + own, g["group"] + weights, g["group_level"] + level
    for k in np.flatnonzero(np.diff(begins)):
        at = slice(begins[k], begins[k + 1])
        own, g["member"][k], g["member_level"][k] = _choice(of_known[at], member[at], p["member"][k], p["member_level"][k], back[at])
        loss += own
    to_state = np.zeros_like(state)
    to_state[known] = back

    of_query, of_heard = np.empty((count, BLOCK, HEAD), kind), np.empty((count, SPAN, 2 * HEAD), kind)
    of_mask = np.zeros((BLOCK, SPAN), kind)
    for k, (query, heard, attention, part, mixed, level, active) in zip(range(0, count, ROWS), kept):
        back = to_state[k * BLOCK : (k + ROWS) * BLOCK]
        g["down"] += active.T @ back
        raised = back @ p["down"].T
        raised *= active > 0
        g["up"] += level.T @ raised
        g["up_level"] += raised.sum(axis=0)
        back += raised @ p["up"].T
        g["mix"] += mixed.reshape(-1, HEAD).T @ back
        to_mixed = (back @ p["mix"].T).reshape(mixed.shape) * part
        np.matmul(attention.swapaxes(1, 2), to_mixed, out=of_heard[k : k + ROWS, :, HEAD:])
        slope = to_mixed @ heard[..., HEAD:].swapaxes(1, 2)
        slope -= (to_mixed * mixed).sum(axis=-1, keepdims=True)
        slope *= attention
        of_mask += slope.sum(axis=0)
        np.matmul(slope, heard[..., :HEAD], out=of_query[k : k + ROWS])
        np.matmul(slope.swapaxes(1, 2), query, out=of_heard[k : k + ROWS, :, :HEAD])
    g["distance"] = np.bincount(_DISTANCE.ravel(), (of_mask * _SEEN).ravel(), SPAN).astype(kind)

    size = len(p["own"])
    heard = _sums(seen.ravel(), of_heard.reshape(-1, 2 * HEAD), size)
    own = _sums(now.ravel(), np.concatenate([to_state, of_query.reshape(-1, HEAD)], axis=1), size)
    g["before"] = _sums(last.ravel(), to_state, size)
    g["query"] = p["own"].T @ own[:, SIZE:] * kind(HEAD**-0.5)
    g["key"], g["value"] = np.split(p["own"].T @ heard, 2, axis=1)
    g["own"] = own[:, :SIZE] + own[:, SIZE:] @ to_query.T + heard @ to_heard.T
    return float(loss) / len(known), {name: x / kind(len(known)) for name, x in g.items()}


def _sums(ranks: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows of each rank."""
    order = np.argsort(ranks.astype(np.uint16), kind="stable")
    ranks = ranks[order]
    first = np.flatnonzero(np.r_[True, ranks[1:] != ranks[:-1]])
    out = np.zeros((size, rows.shape[1]), rows.dtype)
    out[ranks[first]] = np.add.reduceat(rows[order], first)
    return out


class Learner:
    """Improves parameters by steps of Adam. Those it was given stay as they are."""

    def __init__(self, p: Parameters):
        self.p, self.steps = dict(p), 0
        self._mean = {name: np.zeros_like(x) for name, x in p.items()}
        self._square = {name: np.zeros_like(x) for name, x in p.items()}

    def step(self, windows: np.ndarray, rate: float) -> None:
        _, g = gradients(self.p, windows.astype(np.intp))
        self.steps += 1
        rate *= np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        for name, x in g.items():
            mean, square = self._mean[name], self._square[name]
            mean += 0.1 * (x - mean)
            square += 0.01 * (x * x - square)
            self.p[name] = self.p[name] - np.float32(rate) * mean / (np.sqrt(square) + np.float32(1e-8))


def learn(p: Parameters, windows: np.ndarray, steps: int, rates: tuple[float, float], batch: int = 32, seed: int = 0) -> Parameters:
    """The parameters after ``steps`` steps over random batches of ``windows``.

    The step size falls evenly between the two ``rates``. Every window is drawn once
    before any is drawn again."""
    if not len(windows):
        return p
    draw = np.random.default_rng(seed)
    learner = Learner(p)
    order = np.zeros(0, int)
    for step in range(1, steps + 1):
        if len(order) < batch:
            order = np.r_[order, draw.permutation(len(windows))]
        learner.step(windows[order[:batch]], rates[0] + (rates[1] - rates[0]) * step / steps)
        order = order[batch:]
    return learner.p


class Reader:
    """Predicts with fixed parameters; what depends on single tokens only is computed once."""

    def __init__(self, p: Parameters):
        self.p = p
        self.mask = _mask(p)
        self.query = p["own"] @ p["query"] * np.float32(HEAD**-0.5)
        self.key, self.value = p["own"] @ p["key"], p["own"] @ p["value"]

    def _states(self, windows: np.ndarray) -> np.ndarray:
        p = self.p
        seen, now = windows[:, :-1], windows[:, CONTEXT:-1]
        attention = _take(self.query, now) @ _take(self.key, seen).swapaxes(1, 2)
        attention += self.mask
        _exp(attention, 60)
        heard = attention @ _take(self.value, seen)
        heard /= (attention @ np.ones(SPAN, np.float32))[..., None]
        level = heard.reshape(-1, HEAD) @ p["mix"]
        level += _take(p["own"], now.ravel())
        level += _take(p["before"], windows[:, CONTEXT - 1 : -2].ravel())
        raised = level @ p["up"]
        raised += p["up_level"]
        level += np.maximum(raised, 0, out=raised) @ p["down"]
        return level

    def log_chances(self, windows: np.ndarray) -> np.ndarray:
        """Natural log chance of each row's last ``BLOCK`` tokens."""
        p = self.p
        target = windows[:, CONTEXT + 1 :].ravel()
        state = np.concatenate([self._states(windows[k : k + ROWS]) for k in range(0, len(windows), ROWS)])
        rows = np.arange(len(target))
        group = target // GROUP
        order, begins = _by_group(group, len(p["member"]))
        state, group, member = np.take(state, order, axis=0), group[order], target[order] % GROUP
        logits = state @ p["group"]
        logits += p["group_level"]
        chance = np.minimum(logits[rows, group], 80)
        total, inside = _exp(logits, 80) @ np.ones(logits.shape[1], np.float32), np.empty_like(chance)
        for k in np.flatnonzero(np.diff(begins)):
            a, b = begins[k], begins[k + 1]
            logits = state[a:b] @ p["member"][k]
            logits += p["member_level"][k]
            chance[a:b] += np.minimum(logits[rows[: b - a], member[a:b]], 80)
            inside[a:b] = _exp(logits, 80) @ np.ones(GROUP, np.float32)
        chance -= np.log(total) + np.log(inside)
        out = np.empty_like(chance)
        out[order] = chance
        return out.reshape(-1, BLOCK)
