"""A small causal self-attention language model in NumPy: parameters, gradients and context windows.

One attention layer with a residual connection operates on token and position embeddings. With a single head, the key
projection can be folded into the query projection, so the embeddings themselves are the keys. The next symbol is
predicted with a class-factored softmax: first its frequency class, then the symbol within the class (Goodman, "Classes
for Fast Maximum Entropy Training", 2001). This needs a few dozen exponentials per token rather than one per symbol.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, starmap
from math import ceil, log

import numpy as np

from readmeter.llm.tasks import offsets, concat_ranges, find_runs

MAX_EXPONENT = 30.0
# Multiples of the BLAS kernels' row tile size, so that blocked products round the same way as one full product.
BLOCK_WINDOWS = 180
BLOCK_PLACES = 2016

BLOCK_ODDS = 2**16
BUFFER_NUMBERS = 512

Exponential = Callable[[np.ndarray], np.ndarray]


def exact_exp(exponents: np.ndarray) -> np.ndarray:
    """Exponentiate in place, clipping the input so that sums of the results cannot overflow or underflow."""
    return np.exp(
        exponents.clip(-MAX_EXPONENT, MAX_EXPONENT, out=exponents), out=exponents
    )


def fast_exp(exponents: np.ndarray) -> np.ndarray:
    """Approximate ``exact_exp`` for float32 in a fifth of the time. The error is within 3%, far below gradient noise.

    The scaled exponent is written into the bits of the result (Schraudolph, "A Fast, Compact Approximation of the
    Exponential Function", 1999).
    """
    for block in _blocks(0, exponents.size, BLOCK_ODDS):
        chunk = exponents.reshape(-1)[block]
        chunk.clip(-MAX_EXPONENT, MAX_EXPONENT, out=chunk)
        chunk *= 2**23 / log(2)
        chunk += 2**23 * (127 - 0.0436)
        np.copyto(chunk.view(np.int32), chunk, casting="unsafe")
    return exponents


def _blocks(start: int, stop: int, size: int) -> Iterator[slice]:
    return starmap(slice, pairwise([*range(start, stop, size), stop]))


@contextmanager
def _small_numpy_buffers() -> Iterator[None]:
    """Shrink the ufunc buffer, since NumPy copies operands that are broadcast along rows shorter than the buffer."""
    with np.errstate():
        np.setbufsize(BUFFER_NUMBERS)
        yield


@dataclass(frozen=True)
class Windows:
    """A batch of windows, one per row: ``inputs``, next-symbol ``targets`` and a mask of ``scored`` positions."""

    inputs: np.ndarray
    targets: np.ndarray
    scored: np.ndarray


@dataclass(frozen=True)
class WindowPlan:
    """Sliding windows of ``context`` symbols over concatenated texts, with each symbol scored in exactly one window.

    A text's first window scores every position. Each later window advances by ``stride`` and scores only positions
    the previous one did not cover, so each of those has at least ``context - stride`` symbols of context.
    """

    context: int
    owners: np.ndarray
    starts: np.ndarray
    skipped: np.ndarray
    ends: np.ndarray

    @classmethod
    def over(cls, edges: np.ndarray, context: int, stride: int) -> "WindowPlan":
        counts = 1 + np.maximum(np.diff(edges) - context + stride - 1, 0) // stride
        text_idx = np.repeat(np.arange(len(counts)), counts)
        window_idx = concat_ranges(np.zeros_like(counts), counts)
        skipped = np.where(window_idx > 0, context - stride, 0)
        return cls(
            context,
            text_idx,
            edges[text_idx] + window_idx * stride,
            skipped,
            edges[text_idx + 1],
        )

    def cut(self, symbols: np.ndarray, indices: np.ndarray) -> Windows:
        """Extract the given windows. All texts share one end symbol, which doubles as the next text's start symbol."""
        starts = self.starts[indices]
        prefix_masks = np.tri(self.context + 1, self.context, -1, bool)
        rows = symbols.take(starts[:, None] + np.arange(-1, self.context), mode="wrap")
        in_text = prefix_masks.take(self.ends[indices] - starts, axis=0, mode="clip")
        return Windows(
            rows[:, :-1],
            rows[:, 1:],
            in_text & ~prefix_masks.take(self.skipped[indices], axis=0),
        )


@dataclass(frozen=True)
class Network:
    """The model architecture. Its weights are one flat vector, which makes them easy to update and to average.

    Class ``n`` holds the symbols from ``class_edges[n]`` up to ``class_edges[n + 1]``.
    """

    class_edges: np.ndarray
    width: int
    context: int

    @cached_property
    def class_of(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.class_edges) - 1, dtype=np.uint8),
            np.diff(self.class_edges),
        )

    @cached_property
    def _rows(self) -> np.ndarray:
        n_symbols = self.class_edges[-1]
        n_classes = len(self.class_edges) - 1
        return offsets(
            [n_symbols, self.context, self.width, self.width, n_classes, n_symbols]
        )

    def matrices(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return views of the symbol and position embeddings, query and value projections, and both output layers."""
        return [
            weights.reshape(-1, self.width)[start:stop]
            for start, stop in pairwise(self._rows.tolist())
        ]

    def initial_weights(self, priors: np.ndarray, seed: int) -> np.ndarray:
        """Initialise weights to predict the unigram ``priors``. An output layer's last column is its bias."""
        weights = np.random.default_rng(seed).normal(
            0, self.width**-0.5, self._rows[-1] * self.width
        )
        *_, w_class, w_symbol = self.matrices(weights)
        w_class[:], w_symbol[:] = 0, 0
        class_priors = np.add.reduceat(priors, self.class_edges[:-1])
        w_class[:, -1], w_symbol[:, -1] = np.log(class_priors), np.log(
            priors / class_priors[self.class_of]
        )
        return weights.astype(np.float32)

    def log_likelihoods(
        self,
        weights: np.ndarray,
        windows: Windows,
        gradient: np.ndarray | None = None,
        exp: Exponential = exact_exp,
    ) -> np.ndarray:
        """Return the natural log probability of each window's scored targets.

        If given, a zeroed ``gradient`` is filled with the gradient of the total negative log-likelihood. ``exp`` is
        used for attention, and also for the output softmax when computing a gradient. Otherwise that softmax is exact.
        """
        start_col = windows.scored.any(axis=0).argmax()
        positions, class_probs, symbol_probs = self._chances(
            weights, windows, start_col, gradient, exp
        )
        return np.bincount(
            positions // (self.context - start_col),
            np.log(class_probs) + np.log(symbol_probs),
            len(windows.inputs),
        )

    def gradient(
        self, weights: np.ndarray, windows: Windows, exp: Exponential = exact_exp
    ) -> np.ndarray:
        """Return the same gradient as ``log_likelihoods`` without computing the likelihoods."""
        gradient = np.zeros_like(weights)
        self._chances(weights, windows, 0, gradient, exp)
        return gradient

    @_small_numpy_buffers()
    def _chances(
        self,
        weights: np.ndarray,
        windows: Windows,
        start_col: int,
        gradient: np.ndarray | None,
        exp: Exponential,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the scored positions from ``start_col`` on, with P(class) and P(symbol | class) for each target."""
        *attention_params, w_class, w_symbol = self.matrices(weights)
        layer = _Attention(
            *attention_params,
            windows.inputs,
            start_col,
            exp,
            learns=gradient is not None,
        )
        positions = np.flatnonzero(windows.scored[:, start_col:])
        targets = windows.targets[:, start_col:].take(positions)
        classes = self.class_of.take(targets)
        order = np.argsort(classes, kind="stable")
        positions = positions.take(order)
        targets = targets.take(order)
        classes = classes.take(order)
        bounds = np.searchsorted(
            classes, np.arange(len(self.class_edges), dtype=classes.dtype)
        )
        outputs = layer.forward().reshape(-1, self.width)
        if gradient is None:
            return positions, *self._exact_chances(
                w_class, w_symbol, outputs, positions, bounds, targets
            )

        hidden = outputs.take(positions, axis=0)
        del outputs
        *d_attention_params, d_w_class, d_w_symbol = self.matrices(gradient)
        # The extra row is a zero gradient shared by all unscored positions.
        d_hidden = np.empty((len(positions) + 1, self.width), weights.dtype)
        class_probs = _backprop_classes(
            w_class, hidden, bounds, exp, d_w_class, d_hidden
        )
        symbol_probs = np.empty_like(class_probs)
        for rows, probs in _backprop_symbols(
            w_symbol, self.class_edges, hidden, bounds, targets, exp, d_w_symbol
        ):
            symbol_probs[rows] = probs
            d_hidden[rows] += hidden[rows]
        d_hidden[-1] = 0
        row_idx = np.full(windows.inputs[:, start_col:].shape, len(positions))
        row_idx.reshape(-1)[positions] = np.arange(len(positions))
        layer.back(d_hidden, row_idx, *d_attention_params)
        return positions, class_probs, symbol_probs

    def _exact_chances(
        self,
        w_class: np.ndarray,
        w_symbol: np.ndarray,
        outputs: np.ndarray,
        positions: np.ndarray,
        bounds: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Return the exact class and symbol probabilities of the targets without storing the full distributions.

        Class ``n``'s positions start at ``bounds[n]`` and share the same candidates, so one matrix product per block
        serves both softmaxes. Blocks are sized to fit the CPU cache.
        """
        (numerators, totals), n_classes = np.empty(
            (2, 2, len(positions)), outputs.dtype
        ), len(w_class)
        target_rows = targets + (n_classes - self.class_edges[:-1]).repeat(
            np.diff(bounds)
        )
        ones = np.ones(len(w_symbol), outputs.dtype)
        columns = np.arange(ceil(BLOCK_ODDS / n_classes))
        spans = zip(pairwise(self.class_edges.tolist()), pairwise(bounds.tolist()))
        for class_idx, ((low, high), (start, stop)) in enumerate(spans):
            w_output = np.concatenate([w_class, w_symbol[low:high]])
            for rows in _blocks(start, stop, ceil(BLOCK_ODDS / len(w_output))):
                exp_logits = exact_exp(
                    w_output @ outputs.take(positions[rows], axis=0).T
                )
                size = rows.stop - rows.start
                numerators[0, rows], numerators[1, rows] = exp_logits[
                    class_idx
                ], exp_logits.take(target_rows[rows] * size + columns[:size])
                np.matmul(ones[:n_classes], exp_logits[:n_classes], out=totals[0, rows])
                np.matmul(ones[low:high], exp_logits[n_classes:], out=totals[1, rows])
        return numerators / totals


class _Attention:
    """Causal self-attention over windows of ``inputs``, for positions from ``start_col`` on.

    Windows are processed one block at a time so that intermediate arrays stay in the CPU cache. Activations are saved
    for the backward pass only if ``learns`` is set.
    """

    def __init__(
        self,
        embedding: np.ndarray,
        position: np.ndarray,
        w_query: np.ndarray,
        w_value: np.ndarray,
        inputs: np.ndarray,
        start_col: int,
        exp: Exponential,
        learns: bool,
    ) -> None:
        self._embedding = embedding
        self._position = position
        self._inputs = inputs
        self._first = start_col
        self._exp = exp
        self._maps = np.hstack([w_query, w_value])
        self._maps[:, -1] = 0
        self._blocks = list(_blocks(0, len(inputs), BLOCK_WINDOWS))
        self._read = np.empty(
            (len(inputs if learns else inputs[:BLOCK_WINDOWS]), *position.shape),
            position.dtype,
        )
        self._mapped = np.empty(
            (*self._read.shape[:2], self._maps.shape[1]), position.dtype
        )
        self._learns, self._kept = learns, []

    def forward(self) -> np.ndarray:
        """Return each position's attention output plus its residual. The last component is 1, for the biases."""
        (context, width), start_col = self._position.shape, self._first
        outputs = np.empty(
            (len(self._inputs), context - start_col, width), self._read.dtype
        )
        causal_mask = np.tri(context, dtype=outputs.dtype)[start_col:]
        for block in self._blocks:
            buffer_rows = block if self._learns else slice(block.stop - block.start)
            embedded = self._read[buffer_rows]
            projected = self._mapped[buffer_rows]
            np.add(
                self._embedding.take(self._inputs[block], axis=0),
                self._position,
                out=embedded,
            )
            np.matmul(
                embedded.reshape(-1, width),
                self._maps,
                out=projected.reshape(-1, 2 * width),
            )
            # Set each value's last component to 1 so that the weighted sum also yields the softmax denominator.
            projected[..., -1] = 1
            attention = self._exp(projected[:, start_col:, :width] @ embedded.mT)
            attention *= causal_mask
            attended = attention @ projected[..., width:]
            scales = 1 / attended[..., -1]
            attended *= scales.repeat(width).reshape(attended.shape)
            np.add(attended, embedded[:, start_col:], out=outputs[block])
            outputs[block, :, -1] = 1
            if self._learns:
                self._kept.append((attention, attended, scales))
        return outputs

    def back(
        self, d_outputs: np.ndarray, row_idx: np.ndarray, *gradients: np.ndarray
    ) -> None:
        """Backpropagate into the four matrices' ``gradients``. ``row_idx`` maps positions to rows of ``d_outputs``."""
        d_embedding, d_position, d_w_query, d_w_value = gradients
        width = self._position.shape[1]
        start_col = self._first
        # Scatter-add cost is per element, so view adjacent floats as one complex number when the width is even.
        packed_dtype = (
            d_embedding.dtype
            if width % 2
            else np.result_type(d_embedding, np.complex64)
        )
        sums = d_embedding.view(packed_dtype)
        flat_idx = np.arange(sums.size).reshape(sums.shape)
        for block, (attention, attended, scales) in zip(self._blocks, self._kept):
            embedded = self._read[block]
            projected = self._mapped[block]
            queries = projected[:, start_col:, :width]
            values = projected[..., width:]
            d_attended = d_outputs.take(row_idx[block], axis=0)
            d_attended[..., -1] = 0
            d_sums = scales.repeat(width).reshape(attended.shape)
            d_sums *= d_attended
            d_sums[..., -1] = -np.einsum("...i,...i", d_sums, attended)
            d_scores = d_sums @ values.mT
            d_scores *= attention
            d_embedded = d_scores.mT @ queries
            # The queries and values are no longer needed, so reuse their buffers for their gradients.
            projected[:, :start_col, :width] = 0
            np.matmul(d_scores, embedded, out=queries)
            np.matmul(attention.mT, d_sums, out=values)
            d_embedded += (projected.reshape(-1, 2 * width) @ self._maps.T).reshape(
                embedded.shape
            )
            d_embedded[:, start_col:] += d_attended
            np.add.at(
                sums.reshape(-1),
                flat_idx.take(self._inputs[block], axis=0).ravel(),
                d_embedded.view(packed_dtype).ravel(),
            )
            d_embedded[0] += d_position
            d_embedded.sum(axis=0, out=d_position)
        d_projections = self._read.reshape(-1, width).T @ self._mapped.reshape(
            -1, 2 * width
        )
        d_w_query[:], d_w_value[:, :-1] = (
            d_projections[:, :width],
            d_projections[:, width:-1],
        )


def _backprop_classes(
    layer: np.ndarray,
    hidden: np.ndarray,
    bounds: np.ndarray,
    exp: Exponential,
    d_layer: np.ndarray,
    d_hidden: np.ndarray,
) -> np.ndarray:
    """Return the target class probability for each row of ``hidden``. Class ``n``'s rows start at ``bounds[n]``.

    Negative log-likelihood gradients are written to ``d_layer`` and ``d_hidden``. Rows are processed in blocks to stay
    in the CPU cache.
    """
    d_logits = np.empty((len(layer), len(hidden)), layer.dtype)
    probs = np.empty(len(hidden), layer.dtype)
    ones = np.ones(len(layer), layer.dtype)
    targets = np.arange(len(layer)).repeat(np.diff(bounds))
    columns = np.arange(BLOCK_PLACES + 1)
    # A single trailing row would be multiplied as a vector and round differently, so merge it into the previous block.
    for rows in starmap(
        slice,
        pairwise([0, *range(BLOCK_PLACES, len(hidden) - 1, BLOCK_PLACES), len(hidden)]),
    ):
        exp_logits = exp(layer @ hidden[rows].T)
        totals = ones @ exp_logits
        probs[rows] = _softmax_error_inplace(
            exp_logits.reshape(-1),
            targets[rows] * len(totals) + columns[: len(totals)],
            totals,
        )
        exp_logits *= 1 / totals
        np.matmul(exp_logits.T, layer, out=d_hidden[rows])
        d_logits[:, rows] = exp_logits
    np.matmul(d_logits, hidden, out=d_layer)
    return probs


def _backprop_symbols(
    layer: np.ndarray,
    edges: np.ndarray,
    hidden: np.ndarray,
    bounds: np.ndarray,
    targets: np.ndarray,
    exp: Exponential,
    d_layer: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices and the within-class probabilities of their ``targets``, a few classes at a time.

    Class ``n``'s rows start at ``bounds[n]`` and its symbols at ``edges[n]``. Negative log-likelihood gradients are
    written to ``d_layer``, and the yielded rows of ``hidden`` are overwritten with their own gradients.
    """
    counts = np.diff(bounds)
    starts = offsets(np.diff(edges) * counts)
    base_offsets = (starts[:-1] - edges[:-1] * counts - bounds[:-1]).repeat(counts)
    target_idx = base_offsets + targets * counts.repeat(counts) + np.arange(len(hidden))
    ones, (totals, scales) = np.ones(len(layer), layer.dtype), np.empty(
        (2, len(hidden)), layer.dtype
    )
    spans = list(
        zip(
            *(starmap(slice, pairwise(splits.tolist())) for splits in (edges, bounds)),
            counts.tolist(),
        )
    )
    for start, stop in pairwise(
        [*find_runs(starts[:-1] // BLOCK_ODDS)[0].tolist(), len(counts)]
    ):
        splits, batch_rows = (starts[start : stop + 1] - starts[start]).tolist(), slice(
            bounds[start], bounds[stop]
        )
        buffer, classes = np.empty(splits[-1], layer.dtype), zip(
            spans[start:stop], starmap(slice, pairwise(splits))
        )
        blocks = [
            (symbols, rows, buffer[segment].reshape(-1, n))
            for (symbols, rows, n), segment in classes
            if n
        ]
        for symbols, rows, logits in blocks:
            np.matmul(layer[symbols], hidden[rows].T, out=logits)
        exp(buffer)
        for symbols, rows, logits in blocks:
            np.matmul(ones[symbols], logits, out=totals[rows])
        probs = _softmax_error_inplace(
            buffer, target_idx[batch_rows] - starts[start], totals[batch_rows]
        )
        np.divide(1, totals[batch_rows], out=scales[batch_rows])
        for symbols, rows, d_logits in blocks:
            d_logits *= scales[rows]
            np.matmul(d_logits, hidden[rows], out=d_layer[symbols])
            np.matmul(d_logits.T, layer[symbols], out=hidden[rows])
        yield batch_rows, probs


def _softmax_error_inplace(
    exp_logits: np.ndarray, target_idx: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return the target probabilities and overwrite the flat ``exp_logits`` with logit gradients times ``totals``."""
    probs = exp_logits.take(target_idx) / totals
    exp_logits[target_idx] = (probs - 1) * totals
    return probs


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates its own copy of ``weights``."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights = weights.copy()
        self.steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self.steps += 1
        # The epsilon keeps the moving averages of unused symbols from decaying into denormals, which are very slow.
        gradient = gradient + 1e-9
        update = gradient - self._mean
        update *= 0.1
        self._mean += update
        gradient *= gradient
        gradient -= self._square
        gradient *= 0.01
        self._square += gradient
        denominator = np.sqrt(self._square, out=gradient)
        denominator += 0.1
        np.multiply(
            self._mean,
            learning_rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps),
            out=update,
        )
        update /= denominator
        self.weights -= update
