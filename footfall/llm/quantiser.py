"""Binary codes for vectors by iterative quantisation (Gong and Lazebnik, 2011).

Unit vectors are centred, projected onto their principal axes and rotated to minimise their distance
to the vertices of the binary hypercube, which balances the variance across bits. Rotations learned
from different random initialisations are concatenated to reach the code length the index needs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

PREFIX_BITS = 128

_MAX_AXES = 128
_ROTATION_ITERATIONS = 50

# Target number of unrelated vectors per bucket, used to choose the substring width.
_BUCKET_ROWS = 16
_WIDTHS = range(8, 33)
_MAX_TABLES = 512
_CALIBRATION_PAIRS = 8000


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors as ``tables`` substrings of ``width`` bits each.

    ``radius`` is the maximum Hamming distance between the full codes of near neighbours, and
    ``prefix_radius`` is the maximum over the first ``PREFIX_BITS`` alone.
    """

    centre: np.ndarray
    planes: np.ndarray
    tables: int
    width: int
    radius: int
    prefix_radius: int

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the code substrings and the packed prefix bytes, each with one row per vector."""
        bits = (
            l2_normalise(fold_to_length(vectors, len(self.centre))) - self.centre
        ) @ self.planes > 0
        bit_weights = np.uint32(1) << np.arange(self.width, dtype=np.uint32)
        substrings = bits.reshape(len(vectors), self.tables, self.width) @ bit_weights
        prefixes = np.pad(bits, ((0, 0), (0, PREFIX_BITS)))[:, :PREFIX_BITS]
        return substrings, np.packbits(prefixes, axis=1)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row so that squaring cannot overflow, using a power of two to avoid rounding."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def fold_to_length(vectors: np.ndarray, length: int) -> np.ndarray:
    """Resize rows to ``length`` by zero-padding short ones, or wrapping and summing long ones."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % length)))
    return padded.reshape(len(vectors), -1, length).sum(axis=1)


def learn_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation by alternating binary code assignment and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.normal(size=(projected.shape[1],) * 2)).Q
    for _ in range(_ROTATION_ITERATIONS):
        codes = np.copysign(1.0, projected @ rotation)
        u, _, vh = np.linalg.svd(projected.T @ codes)
        rotation = u @ vh
    return rotation


def fit_quantiser(
    sample: np.ndarray, num_rows: int, threshold: float, recall: float, seed: int
) -> Quantiser:
    """Fit a quantiser for ``num_rows`` vectors that achieves ``recall`` at the cosine threshold.

    Half the sample trains the rotations. Recall is measured on pairs generated from the other half
    at exactly that cosine similarity, and tables are added until the target is met. If that takes
    too many tables, substrings are shortened, which costs time but not recall. At zero width, the
    index falls back to comparing all pairs.
    """
    rng = np.random.default_rng(seed)
    sample = l2_normalise(sample)
    centre = sample.sum(axis=0) / (len(sample) + sample.shape[1])
    train, held_out = np.split(sample, [len(sample) // 2])
    left, right = (
        side - centre for side in _make_calibration_pairs(held_out, threshold, rng)
    )
    rotations = _generate_rotations(train - centre, rng)
    planes, bit_flips = np.empty((sample.shape[1], 0)), np.empty(
        (_CALIBRATION_PAIRS, 0), bool
    )
    target_width = np.clip(
        round(math.log2(num_rows / _BUCKET_ROWS)), _WIDTHS[0], _WIDTHS[-1]
    )
    for width in range(target_width, 0, -1):
        matched = np.zeros(_CALIBRATION_PAIRS, bool)
        for num_tables in range(1, _MAX_TABLES + 1):
            bits = num_tables * width
            while planes.shape[1] < bits:
                new_planes = next(rotations)
                planes = np.hstack([planes, new_planes])
                bit_flips = np.hstack(
                    [bit_flips, (left @ new_planes > 0) != (right @ new_planes > 0)]
                )
            matched |= ~bit_flips[:, bits - width : bits].any(axis=1)
            if matched.mean() >= recall:
                radii = (
                    _estimate_hamming_radius(bit_flips[:, :end])
                    for end in (bits, min(bits, PREFIX_BITS))
                )
                return Quantiser(centre, planes[:, :bits], num_tables, width, *radii)
    return Quantiser(
        centre, planes[:, :0], tables=1, width=0, radius=0, prefix_radius=0
    )


def _estimate_hamming_radius(bit_flips: np.ndarray) -> int:
    """Return the calibration pairs' maximum Hamming distance plus a one-sigma safety margin."""
    distances = bit_flips.sum(axis=1)
    return math.ceil(distances.max() + distances.std())


def _generate_rotations(
    centred: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_MAX_AXES:]
    projected = centred @ axes
    while True:
        yield axes @ learn_rotation(projected, rng)


def _make_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with rotated copies at the given cosine similarity.

    Each copy is rotated towards another sampled vector, or randomly if the two are nearly parallel.
    """
    anchors, targets = rng.choice(sample, (2, _CALIBRATION_PAIRS))
    targets = targets + 0.1 * l2_normalise(rng.normal(size=anchors.shape))
    orthogonal = l2_normalise(
        targets - anchors * (anchors * targets).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
