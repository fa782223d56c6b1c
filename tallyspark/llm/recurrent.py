"""A small two-way gated recurrent network over words, in NumPy.

A word enters as the sum of an embedding of its own and the mean embedding of
its character trigrams.  One unit reads a window forwards and one backwards;
attention weighs their states into a single logit per window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallyspark.llm.words import ALPHANUMERIC, Words, mix

WINDOW, STRIDE = 64, 48
_WORD_ROWS, _TRIGRAM_ROWS, _WIDTH, _STATES = 1 << 14, 1 << 12, 12, 8


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class WordInputs:
    """Distinct words of a slice of texts: rows of their own and their trigrams' embeddings; ``place`` maps words to them."""

    def __init__(self, words: Words):
        hashes, first, self.place = np.unique(words.hashes(), return_index=True, return_inverse=True)
        self.own = (hashes % np.uint64(_WORD_ROWS)).astype(np.int64)
        starts, self.sizes = words.starts[first], (words.ends - words.starts)[first]
        self.begins = np.cumsum(self.sizes) - self.sizes
        inside = np.arange(self.sizes.sum()) - np.repeat(self.begins, self.sizes)
        at, last = np.repeat(starts, self.sizes) + inside, inside == np.repeat(self.sizes, self.sizes) - 1
        letters = words.data | 0x20
        left = np.where(inside == 0, 0, letters[np.maximum(at - 1, 0)]).astype(np.uint64)
        right = np.where(last, 0, letters[np.minimum(at + 1, len(letters) - 1)]).astype(np.uint64)
        self.trigrams = (mix(left << np.uint64(16) | letters[at].astype(np.uint64) << np.uint64(8) | right) % np.uint64(_TRIGRAM_ROWS)).astype(np.int64)


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions (-1 beyond a text's end) of all overlapping windows, and the text of each window.

    Every text has at least one window, an empty text an empty one.
    """
    n = 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(counts)), n)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * STRIDE
    place = start[:, None] + np.arange(WINDOW)
    return np.where(place < counts[text, None], place + (np.cumsum(counts) - counts)[text, None], -1), text


class WindowNetwork:
    """The network's weights, and how they score and learn."""

    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)
        draw = lambda scale, *shape: (random.normal(size=shape) * scale).astype(np.float32)
        self.weights = {
            "word": draw(0.05, _WORD_ROWS, _WIDTH), "trigram": draw(0.05, _TRIGRAM_ROWS, _WIDTH),
            "enter": draw(_WIDTH ** -0.5, _WIDTH, 2 * 3 * _STATES), "bias": draw(0, 2 * 3 * _STATES),
            "recur": draw(_STATES ** -0.5, 2, _STATES, 3 * _STATES), "attend": draw(0.1, 2, _STATES),
            "leave": draw(0.3, 2, _STATES), "level": draw(0, 1)}

    def embed(self, inputs: WordInputs) -> np.ndarray:
        w = self.weights
        if not len(inputs.own):
            return np.zeros((0, _WIDTH), np.float32)
        return w["word"][inputs.own] + np.add.reduceat(w["trigram"][inputs.trigrams], inputs.begins, axis=0) / inputs.sizes[:, None].astype(np.float32)

    def run(self, entered: np.ndarray, place: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """Logits of windows whose words are rows ``place`` of ``entered`` (-1: none); ``keep`` also returns what learning needs."""
        w, n = self.weights, len(place)
        both = np.stack([place, place[:, ::-1]])
        there = (both >= 0).astype(np.float32)
        table = np.concatenate([entered, np.zeros((1, entered.shape[1]), np.float32)]).reshape(-1, 2, 3 * _STATES)
        state, states, kept = np.zeros((2, n, _STATES), np.float32), np.empty((WINDOW, 2, n, _STATES), np.float32), []
        for t in range(WINDOW):
            x = np.stack([table[both[0, :, t], 0], table[both[1, :, t], 1]])
            a = state @ w["recur"]
            gates = _sigmoid(x[..., :2 * _STATES] + a[..., :2 * _STATES])
            update, reset = gates[..., :_STATES] * there[:, :, t, None], gates[..., _STATES:]
            fresh = np.tanh(x[..., 2 * _STATES:] + reset * a[..., 2 * _STATES:])
            if keep:
                kept.append((state, gates[..., :_STATES], update, reset, fresh, a[..., 2 * _STATES:]))
            state = state + update * (fresh - state)
            states[t] = state
        states[:, 1] = states[::-1, 1].copy()  # both directions by the word they stand at
        seen = there[0].T
        force = np.where(seen > 0, np.einsum("tdns,ds->tn", states, w["attend"]), -30)
        share = np.exp(force - force.max(axis=0)) * np.maximum(seen, 1e-9)
        share /= share.sum(axis=0)
        pooled = np.einsum("tn,tdns->dns", share, states)
        logits = np.einsum("dns,ds->n", pooled, w["leave"]) + w["level"][0]
        return logits, {"both": both, "there": there, "kept": kept, "states": states, "share": share, "pooled": pooled} if keep else {}

    def logits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The logit of every window of the texts, and each window's text."""
        inputs = WordInputs(words)
        entered = self.embed(inputs) @ self.weights["enter"] + self.weights["bias"]
        place, text = windows(words.counts)
        place = np.where(place >= 0, np.append(inputs.place, 0)[place], -1)
        return np.concatenate([self.run(entered, place[i:i + 1024])[0] for i in range(0, len(place), 1024)]), text

    def gradients(self, inputs: WordInputs, place: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean cross-entropy over windows."""
        w = self.weights
        embedded = self.embed(inputs)
        logits, m = self.run(embedded @ w["enter"] + w["bias"], place, keep=True)
        slope = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        pooled = slope[None, :, None] * w["leave"][:, None]
        on_share = np.einsum("dns,tdns->tn", pooled, m["states"])
        force = m["share"] * (on_share - (m["share"] * on_share).sum(axis=0))
        on_states = m["share"][:, None, :, None] * pooled + force[:, None, :, None] * w["attend"][:, None]
        on_states[:, 1] = on_states[::-1, 1].copy()
        out = {"leave": np.einsum("n,dns->ds", slope, m["pooled"]), "level": slope.sum(keepdims=True),
               "attend": np.einsum("tn,tdns->ds", force, m["states"]), "recur": np.zeros_like(w["recur"])}
        on_table = np.zeros((len(embedded) + 1, 2, 3 * _STATES), np.float32)
        on_state = np.zeros_like(on_states[0])
        for t in reversed(range(WINDOW)):
            state, gate, update, reset, fresh, inner = m["kept"][t]
            on_state = on_state + on_states[t]
            on_update = on_state * (fresh - state) * m["there"][:, :, t, None] * gate * (1 - gate)
            on_fresh = on_state * update * (1 - fresh ** 2)
            on_reset = on_fresh * inner * reset * (1 - reset)
            on_a = np.concatenate([on_update, on_reset, on_fresh * reset], axis=-1)
            on_x = np.concatenate([on_update, on_reset, on_fresh], axis=-1)
            for d in range(2):
                np.add.at(on_table[:, d], m["both"][d, :, t], on_x[d])
            out["recur"] += np.swapaxes(state, 1, 2) @ on_a
            on_state = on_state * (1 - update) + on_a @ np.swapaxes(w["recur"], 1, 2)
        on_entered = on_table[:-1].reshape(len(embedded), -1)
        out |= {"enter": embedded.T @ on_entered, "bias": on_entered.sum(axis=0)}
        on_embedded = on_entered @ w["enter"].T
        out |= {"word": np.zeros_like(w["word"]), "trigram": np.zeros_like(w["trigram"])}
        np.add.at(out["word"], inputs.own, on_embedded)
        np.add.at(out["trigram"], inputs.trigrams, np.repeat(on_embedded / inputs.sizes[:, None], inputs.sizes, axis=0))
        return out


def train_network(texts: list[str], labels: np.ndarray, steps: int = 600, batch: int = 96, rate: float = 0.01, seed: int = 3) -> WindowNetwork:
    """Learn from texts of at most one window each, as many of either label in a step.

    A tenth of the words is hidden in each step, and embeddings move in
    proportion to small slopes, so words of single texts aren't learnt by heart.
    """
    network, random = WindowNetwork(seed), np.random.default_rng(seed)
    sides = [np.flatnonzero(labels == y) for y in (0, 1)]
    if not all(map(len, sides)):
        return network
    mean, square = ({k: np.zeros_like(v) for k, v in network.weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = np.concatenate([random.choice(side, batch // 2) for side in sides])
        words = Words(pa.array([texts[i] for i in chosen]), ALPHANUMERIC)
        inputs = WordInputs(words)
        places, text = windows(words.counts)
        places = places[np.unique(text, return_index=True)[1]]
        places = np.where(places >= 0, np.append(inputs.place, 0)[places], -1)
        places = np.where(random.random(places.shape) < 0.1, -1, places)
        slow = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for name, slope in network.gradients(inputs, places, labels[chosen].astype(np.float32)).items():
            mean[name] += 0.1 * (slope - mean[name])
            square[name] += 0.01 * (slope ** 2 - square[name])
            least = 1e-2 if name in ("word", "trigram") else 1e-6
            change = mean[name] / (1 - 0.9 ** step) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + least)
            network.weights[name] -= (slow * change).astype(np.float32)
    return network
