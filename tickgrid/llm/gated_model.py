"""A small gated recurrent language model in array operations.

Tokens are symbols in classes.  The model predicts a symbol's class from its state,
and within the classes of frequent words also the word (a class-factored softmax).
Many texts run side by side in lanes; states are carried from window to window, and
reset where a text ends, so a text of any length is scored whole.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

LANES = 256


@dataclass(frozen=True)
class Shape:
    """``word_classes`` classes of ``per_class`` words each, then ``other_classes`` classes that are symbols themselves."""

    word_classes: int = 16
    per_class: int = 32
    other_classes: int = 16
    hidden: int = 16

    @property
    def words(self) -> int:
        return self.word_classes * self.per_class

    @property
    def symbols(self) -> int:
        return self.words + self.other_classes

    @property
    def classes(self) -> int:
        return self.word_classes + self.other_classes

    def class_of(self) -> np.ndarray:
        return np.concatenate((np.repeat(np.arange(self.word_classes), self.per_class), self.word_classes + np.arange(self.other_classes)))


class GatedModel:
    """Parameters in one flat vector, so that models trained apart can be averaged."""

    def __init__(self, shape: Shape, end: int, flat: np.ndarray):
        self.shape, self.end, self.flat = shape, end, flat
        self.class_of = shape.class_of()
        h, at = shape.hidden, 0
        for name, dims in (("inputs", (shape.symbols, 3 * h)), ("loop", (h, 3 * h)), ("to_class", (h, shape.classes)), ("class_bias", (shape.classes,)),
                           ("to_word", (shape.word_classes, h, shape.per_class)), ("word_bias", (shape.word_classes, shape.per_class))):
            size = int(np.prod(dims))
            setattr(self, name, flat[at : at + size].reshape(dims))
            at += size

    @classmethod
    def start(cls, shape: Shape, end: int, counts: np.ndarray, seed: int = 5) -> GatedModel:
        """A model that predicts the symbol frequencies ``counts`` whatever its state is."""
        h = shape.hidden
        size = shape.symbols * 3 * h + h * 3 * h + (h + 1) * (shape.classes + shape.words)
        model = cls(shape, end, np.zeros(size, dtype=np.float32))
        random = np.random.default_rng(seed)
        model.inputs[:] = random.normal(0, 0.3, model.inputs.shape)
        model.inputs[:, :h] += 2.0  # keep most of the state at first
        model.loop[:] = random.normal(0, h**-0.5, model.loop.shape)
        counts = counts + 0.5
        model.class_bias[:] = np.log(np.bincount(model.class_of, counts) / counts.sum())
        words = counts[: shape.words].reshape(shape.word_classes, shape.per_class)
        model.word_bias[:] = np.log(words / words.sum(axis=1, keepdims=True))
        return model

    def run(self, symbols: np.ndarray, state: np.ndarray):
        """States before each of ``symbols`` (steps, lanes) and after the last, and what the gates did."""
        steps, lanes = symbols.shape
        h = self.shape.hidden
        inputs = self.inputs[symbols]
        go = (symbols != self.end).astype(np.float32)[:, :, None]
        states = np.empty((steps + 1, lanes, h), np.float32)
        gates = np.empty((steps, lanes, 2 * h), np.float32)
        news = np.empty((steps, lanes, h), np.float32)
        loops = np.empty((steps, lanes, h), np.float32)
        states[0] = state
        for t in range(steps):
            loop = states[t] @ self.loop
            gate = gates[t]
            np.add(inputs[t, :, : 2 * h], loop[:, : 2 * h], out=gate)
            gate *= 0.5
            np.tanh(gate, out=gate)
            gate += 1.0
            gate *= 0.5
            loops[t] = loop[:, 2 * h :]
            new = news[t]
            np.multiply(gate[:, h:], loops[t], out=new)
            new += inputs[t, :, 2 * h :]
            np.tanh(new, out=new)
            after = states[t] - new
            after *= gate[:, :h]
            after += new
            np.multiply(after, go[t], out=states[t + 1])
        return states, gates, news, loops, go

    def _by_class(self, classes: np.ndarray):
        """For each class of words in use, its number and the places of its tokens."""
        order = np.argsort(classes, kind="stable")
        cuts = np.searchsorted(classes[order], np.arange(self.shape.word_classes + 1))
        return [(c, order[cuts[c] : cuts[c + 1]]) for c in range(self.shape.word_classes) if cuts[c + 1] > cuts[c]]

    def log_likelihood(self, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Natural log-probability of every symbol in a window, and the state after it."""
        states = self.run(symbols, state)[0]
        before, flat = states[:-1].reshape(-1, self.shape.hidden), symbols.reshape(-1)
        classes = self.class_of[flat].astype(np.int16)
        scores = before @ self.to_class + self.class_bias
        ones, ones_word = np.ones(self.shape.classes, np.float32), np.ones(self.shape.per_class, np.float32)
        out = scores[np.arange(len(flat)), classes]
        out -= np.log(np.exp(scores, out=scores) @ ones)
        for c, at in self._by_class(classes):
            scores = before[at] @ self.to_word[c] + self.word_bias[c]
            own = scores[np.arange(len(at)), flat[at] % self.shape.per_class]
            out[at] += own - np.log(np.exp(scores, out=scores) @ ones_word)
        return out.reshape(symbols.shape), states[-1]

    def gradient(self, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of the negative log-likelihood of a window, cut off at its start, and the state after it."""
        states, gates, news, loops, go = self.run(symbols, state)
        h, lanes = self.shape.hidden, symbols.shape[1]
        before, flat = states[:-1].reshape(-1, h), symbols.reshape(-1)
        out = GatedModel(self.shape, self.end, np.zeros_like(self.flat))
        classes = self.class_of[flat].astype(np.int16)
        ones, ones_word = np.ones((self.shape.classes, 1), np.float32), np.ones((self.shape.per_class, 1), np.float32)
        part = np.exp(before @ self.to_class + self.class_bias)
        part *= 1 / (part @ ones)
        part[np.arange(len(flat)), classes] -= 1
        out.to_class[:], out.class_bias[:] = before.T @ part, part.sum(axis=0)
        back = part @ self.to_class.T
        for c, at in self._by_class(classes):
            part = np.exp(before[at] @ self.to_word[c] + self.word_bias[c])
            part *= 1 / (part @ ones_word)
            part[np.arange(len(at)), flat[at] % self.shape.per_class] -= 1
            out.to_word[c], out.word_bias[c] = before[at].T @ part, part.sum(axis=0)
            back[at] += part @ self.to_word[c].T
        back = back.reshape(-1, lanes, h)
        keep, reset = gates[:, :, :h], gates[:, :, h:]
        into_new = (1 - keep) * (1 - news * news)
        into_keep = (states[:-1] - news) * keep * (1 - keep)
        into_reset = loops * reset * (1 - reset)
        at_loop = np.empty((len(symbols), lanes, 3 * h), np.float32)
        carried, from_loop = np.zeros((lanes, h), np.float32), np.ascontiguousarray(self.loop.T)
        new = np.empty((len(symbols), lanes, h), np.float32)
        for t in range(len(symbols) - 1, -1, -1):
            carried *= go[t]
            np.multiply(carried, into_new[t], out=new[t])
            np.multiply(carried, into_keep[t], out=at_loop[t, :, :h])
            np.multiply(new[t], into_reset[t], out=at_loop[t, :, h : 2 * h])
            np.multiply(new[t], reset[t], out=at_loop[t, :, 2 * h :])
            carried *= keep[t]
            carried += back[t]
            carried += at_loop[t] @ from_loop
        out.loop[:] = before.T @ at_loop.reshape(-1, 3 * h)
        order = np.argsort(flat, kind="stable")
        first = np.flatnonzero(np.diff(flat[order], prepend=-1))
        at_input = at_loop
        at_input[:, :, 2 * h :] = new
        out.inputs[flat[order][first]] = np.add.reduceat(at_input.reshape(-1, 3 * h)[order], first)
        return out.flat, states[-1]


class Trainer:
    """Adam steps over windows of ``steps`` symbols; backpropagation stops at each window's start."""

    def __init__(self, model: GatedModel, rate: float = 0.01, steps: int = 32, warm_up: int = 200):
        self.model, self.rate, self.steps, self.warm_up = model, rate, steps, warm_up
        self.mean, self.square, self.n = np.zeros_like(model.flat), np.zeros_like(model.flat), 0

    def train(self, lanes: Lanes) -> None:
        state = np.zeros((lanes.width, self.model.shape.hidden), np.float32)
        for window in lanes.windows(self.steps):
            slope, state = self.model.gradient(window, state[: window.shape[1]])
            slope /= self.steps * lanes.width  # windows with few lanes left weigh less
            self.n += 1
            self.mean += 0.1 * (slope - self.mean)
            self.square += 0.01 * (slope * slope - self.square)
            scale = self.rate * min(1.0, self.n / self.warm_up) * (1 - 0.99**self.n) ** 0.5 / (1 - 0.9**self.n)
            self.model.flat -= scale * self.mean / (np.sqrt(self.square) + 1e-6)


class Lanes:
    """Whole texts laid side by side: each goes to the lane with the fewest symbols so far.

    There are up to :data:`LANES` of them, of ``per_lane`` symbols or more.  Lanes are ordered by length and filled up with ``end`` to a common length within a window.
    """

    def __init__(self, symbols: np.ndarray, first: np.ndarray, end: int, per_lane: int = 4096, longest_first: bool = True):
        sizes = np.diff(first)
        self.width = int(max(1, min(LANES, len(sizes), len(symbols) // per_lane)))
        self.first, lane, start = first, np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        loads = [(0, k) for k in range(self.width)]
        for row in np.argsort(-sizes, kind="stable") if longest_first else range(len(sizes)):
            load, k = heapq.heappop(loads)
            lane[row], start[row] = k, load
            heapq.heappush(loads, (load + int(sizes[row]), k))
        loads.sort(reverse=True)
        self.loads = np.array([x[0] for x in loads])
        rank = np.empty(self.width, np.int64)
        rank[[x[1] for x in loads]] = np.arange(self.width)
        self.rows, self.starts = rank[lane], start
        self.table = np.full((int(self.loads[0]), self.width), end, dtype=np.int16)
        at = np.arange(len(symbols)) - np.repeat(first[:-1] - start, sizes)
        self.table[at, np.repeat(self.rows, sizes)] = symbols
        self.sizes = sizes

    def windows(self, steps: int):
        for at in range(0, len(self.table), steps):
            yield self.table[at : at + steps, : int(np.searchsorted(-self.loads, -at))]

    def scores(self, model: GatedModel, steps: int = 64) -> np.ndarray:
        """Log-likelihood of every text."""
        sums = np.zeros((len(self.table) + 1, self.width), np.float64)
        state, at = np.zeros((self.width, model.shape.hidden), np.float32), 0
        for window in self.windows(steps):
            found, state = model.log_likelihood(window, state[: window.shape[1]])
            sums[at + 1 : at + 1 + len(window), : window.shape[1]] = found
            at += len(window)
        np.cumsum(sums, axis=0, out=sums)
        return sums[self.starts + self.sizes, self.rows] - sums[self.starts, self.rows]
