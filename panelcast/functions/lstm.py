"""Numerical core of the recurrent forecaster, in NumPy.

The forecaster is one LSTM layer that starts from a zero state, followed by a
linear output.  With a single time step the forget gate and the recurrent
weights multiply zeros, so the layer reduces to

    h = sigmoid(x Wo + bo) * tanh(sigmoid(x Wi + bi) * tanh(x Wc + bc))
    prediction = h . w + b

and only the weights in it are kept.  With more steps the whole cell runs over
them in order.  Both come with the exact gradient of the mean absolute error
(through time for several steps) and the Adam update (Kingma and Ba, 2015).  These functions
run inside Spark's Python workers on Arrow batches; they never see more than
one batch of rows at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Adam defaults of the original training setup.
LEARNING_RATE = 0.001
BETA1 = 0.9
BETA2 = 0.999
EPSILON = 1e-7


@dataclass(frozen=True)
class Shape:
    """Layer sizes.  Parameters are laid out as one flat vector: the input
    kernel of all live gates side by side, with several steps the recurrent
    kernel, the biases, the output weights and bias.  One step has three live
    gates (input, candidate, output); several have the forget gate too, in the
    order input, forget, candidate, output."""

    inputs: int = 8
    units: int = 50
    steps: int = 1

    @property
    def width(self) -> int:
        """Values per sample: the inputs of all steps, oldest first."""
        return self.inputs * self.steps

    @property
    def gates(self) -> int:
        return 3 if self.steps == 1 else 4

    @property
    def sizes(self) -> list[tuple[str, tuple[int, ...]]]:
        n, u = self.inputs, self.units
        if self.steps == 1:
            return [("W", (n, 3 * u)), ("bias", (3 * u,)), ("w", (u,)), ("b", (1,))]
        return [("W", (n, 4 * u)), ("U", (u, 4 * u)), ("bias", (4 * u,)), ("w", (u,)), ("b", (1,))]

    @property
    def count(self) -> int:
        return sum(int(np.prod(s)) for _, s in self.sizes)


def init_params(shape: Shape, seed: int) -> np.ndarray:
    """Glorot-uniform kernels (the four gate kernels drawn as one matrix), zero biases.

    With one step the forget gate's columns are drawn too, so the live weights
    are those of a full layer, and then dropped: they never matter.  With more,
    the recurrent kernel is orthogonal and the forget gate starts open.
    """
    rng = np.random.default_rng(seed)
    n, u = shape.inputs, shape.units
    gate_limit = np.sqrt(6.0 / (n + 4 * u))
    dense_limit = np.sqrt(6.0 / (u + 1))
    kernel = rng.uniform(-gate_limit, gate_limit, size=(n, 4 * u))
    w = rng.uniform(-dense_limit, dense_limit, size=u)
    if shape.steps == 1:
        live = np.concatenate([kernel[:, :u], kernel[:, 2 * u:]], axis=1)
        return np.concatenate([live.ravel(), np.zeros(3 * u), w, np.zeros(1)]).astype(np.float64)
    recurrent = np.linalg.qr(rng.normal(size=(4 * u, u)))[0].T
    bias = np.repeat([0.0, 1.0, 0.0, 0.0], u)
    return np.concatenate([kernel.ravel(), recurrent.ravel(), bias, w, np.zeros(1)])


def _parts(theta: np.ndarray, shape: Shape) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The kernel of all rows that a gate reads (inputs, with several steps the hidden state, bias), ``w`` and ``b``."""
    split = theta.shape[-1] - shape.units - 1
    kernel = theta[..., :split].reshape(*theta.shape[:-1], -1, shape.gates * shape.units)
    return kernel, theta[..., split:-1], theta[..., -1:]


class Room:
    """Arrays that successive batches of one size share: taking fresh memory for each costs more than the algebra."""

    def __init__(self):
        self.arrays: dict = {}

    def __call__(self, name, shape: tuple[int, ...], dtype) -> np.ndarray:
        found = self.arrays.get(name)
        if found is None or found.shape != shape or found.dtype != dtype:
            found = self.arrays[name] = np.empty(shape, dtype)
        return found


def _through_time(kernel: np.ndarray, x: np.ndarray, shape: Shape, room: Room):
    """The last hidden state (units x rows), and what each step's gradient needs."""
    n, u, kind = shape.inputs, shape.units, kernel.dtype
    # sigmoid(z) = 1 / (1 + exp(-z)) and tanh(z) = 2 sigmoid(2 z) - 1: NumPy's exp takes half the time of its tanh.
    slopes = np.full(shape.gates * u, -1, kind)
    slopes[-2 * u:-u] = -2
    weights = np.swapaxes(kernel * slopes, -1, -2)
    columns = np.swapaxes(x, -1, -2)
    lanes, rows = columns.shape[:-2], columns.shape[-1]
    h = c = np.zeros((*lanes, u, rows), kind)
    steps = []
    for k in range(shape.steps):
        read = room((k, "read"), (*lanes, kernel.shape[-2], rows), kind)
        read[..., :n, :] = columns[..., k * n:(k + 1) * n, :]
        if shape.steps > 1:
            read[..., n:-1, :] = h
        read[..., -1, :] = 1
        z = np.matmul(weights, read, out=room((k, "z"), (*lanes, shape.gates * u, rows), kind))
        with np.errstate(over="ignore"):
            np.exp(z, out=z)
        z += 1
        np.divide(1, z, out=z)
        candidate = z[..., -2 * u:-u, :]
        candidate += candidate
        candidate -= 1
        before, (c, tc, h) = c, (room((k, name), (*lanes, u, rows), kind) for name in "cth")
        np.multiply(z[..., :u, :], candidate, out=c)
        if k:
            np.multiply(z[..., u:2 * u, :], before, out=tc)
            c += tc
        np.multiply(c, -2, out=tc)
        np.exp(tc, out=tc)
        tc += 1
        np.divide(2, tc, out=tc)
        tc -= 1
        np.multiply(z[..., -u:, :], tc, out=h)
        steps.append((read, before, z, tc, h))
    return h, steps


def predict(theta: np.ndarray, x: np.ndarray, shape: Shape) -> np.ndarray:
    kernel, w, b = _parts(theta, shape)
    h, _ = _through_time(kernel, x, shape, Room())
    return (w[..., None, :] @ h)[..., 0, :] + b


def mae_and_gradient(theta: np.ndarray, x: np.ndarray, y: np.ndarray, shape: Shape,
                     room: Room | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Mean absolute error of one batch and its gradient with respect to ``theta``.

    All three may have a leading dimension: as many weights, each with its own batch.
    """
    room = room or Room()
    u = shape.units
    kernel, w, b = _parts(theta, shape)
    h, steps = _through_time(kernel, x, shape, room)
    err = (w[..., None, :] @ h)[..., 0, :] + b - y
    sign = np.sign(err) / err.dtype.type(y.shape[-1])
    grad = np.empty_like(theta)
    d_kernel, d_w, d_b = _parts(grad, shape)
    d_w[...] = (h @ sign[..., None])[..., 0]
    d_b[..., 0] = sign.sum(-1)
    d_gates = 0
    # Gradients of one unit of error; each row's sign is applied with its inputs.
    dh, dc = w[..., None], None
    for k in reversed(range(shape.steps)):
        read, before, z, cell, h = steps[k]
        i, g, o = z[..., :u, :], z[..., -2 * u:-u, :], z[..., -u:, :]
        # In place: what a step leaves in its arrays is not needed again.
        cell *= h
        np.subtract(o, cell, out=cell)
        cell *= dh
        if dc is not None:
            cell += dc
        np.subtract(1, o, out=o)
        o *= h
        o *= dh
        if shape.steps > 1:
            f = z[..., u:2 * u, :]
            dc = np.multiply(cell, f, out=room("dc", cell.shape, cell.dtype))
            np.subtract(1, f, out=f)
            f *= before
            f *= dc
        cell *= i
        np.subtract(1, i, out=i)
        i *= g
        i *= cell
        g *= g
        np.subtract(1, g, out=g)
        g *= cell
        read *= sign[..., None, :]
        d_gates += z @ np.swapaxes(read, -1, -2)
        if k:
            dh = np.matmul(kernel[..., shape.inputs:-1, :], z, out=room("dh", h.shape, h.dtype))
    d_kernel[...] = np.swapaxes(d_gates, -1, -2)
    return np.abs(err).mean(-1), grad


@dataclass
class AdamState:
    """Weights and moments, one line per set of weights trained side by side, and the steps that each has taken."""

    theta: np.ndarray
    m: np.ndarray
    v: np.ndarray
    t: np.ndarray


def adam_step(state: AdamState, grad: np.ndarray, lr: float = LEARNING_RATE) -> None:
    """Update the first ``len(grad)`` sets of weights in place."""
    theta, m, v, t = (a[:len(grad)] for a in (state.theta, state.m, state.v, state.t))
    t += 1
    step = (lr * np.sqrt(1 - BETA2 ** t) / (1 - BETA1 ** t)).astype(theta.dtype)[:, None]
    m *= BETA1
    m += (1 - BETA1) * grad
    v *= BETA2
    v += (1 - BETA2) * grad * grad
    change = np.sqrt(v)
    change += EPSILON
    np.divide(m, change, out=change)
    change *= step
    theta -= change


class MiniBatcher:
    """Cuts a stream of row blocks into groups of up to ``lanes`` minibatches of fixed size, carrying the remainder over.

    Yields ``lanes x batch_size`` rows at a time; only the last groups may have fewer
    lanes, and the very last minibatch fewer rows.
    """

    def __init__(self, batch_size: int, width: int, lanes: int = 1):
        self.batch_size, self.width, self.lanes = batch_size, width, lanes
        self.x = np.empty((0, width), np.float32)
        self.y = np.empty(0, np.float32)

    def _cut(self, lanes: int, size: int):
        rows = lanes * size
        full = len(self.y) // rows * rows if rows else 0
        for start in range(0, full, rows or 1):
            yield (self.x[start:start + rows].reshape(lanes, size, self.width),
                   self.y[start:start + rows].reshape(lanes, size))
        self.x, self.y = self.x[full:], self.y[full:]

    def feed(self, x: np.ndarray, y: np.ndarray):
        self.x = np.concatenate([self.x, x]) if len(self.x) else x
        self.y = np.concatenate([self.y, y]) if len(self.y) else y
        yield from self._cut(self.lanes, self.batch_size)

    def flush(self):
        yield from self._cut(len(self.y) // self.batch_size, self.batch_size)
        yield from self._cut(1, len(self.y))
