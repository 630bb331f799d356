"""Spherical-cap locality-sensitive filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector matches it if their dot product reaches a threshold, the cap height.
A code's directions are all concatenations of one codeword from each of a few small codebooks, in a randomly
rotated space. A vector's matches among billions of filters can thus be found by scoring a few thousand codewords.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

_BLOCKS = 3

# Zero-pad lower-dimensional vectors, as a small cap would otherwise be narrower than the target angle.
_MIN_DIMENSION = 64

# Filters within a code are correlated, so many codes with few matches each give better recall.
_PASSES_PER_CODE = 0.5
_MAX_CAP_FRACTION = 0.01
_FILTER_BITS = 47

SKETCH_BITS = 256


def collision_probability(dimension: int, height: float, angle: float = 0.0) -> float:
    """Return the probability that two vectors at the given angle both match a random filter."""
    thetas = np.linspace(angle / 2, max(math.acos(height), angle / 2), 400)
    tail_probs = np.maximum(1 - (height / np.cos(thetas)) ** 2, 0) ** (
        dimension / 2 - 1
    )
    return float(np.trapezoid(tail_probs, thetas)) / math.pi


@dataclass(frozen=True)
class CapFilters:
    """Spherical-cap filters for a corpus. Every task derives identical codes from these parameters.

    Attributes:
        vectors: Corpus size. Caps shrink as it grows, so that each matches about ``bucket`` random vectors.
        cosine: Cosine similarity threshold.
        meetings: Expected number of filter collisions for a pair at the threshold, regardless of corpus size.
    """

    vectors: int
    cosine: float
    meetings: float
    bucket: int
    seed: int

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching filter ids as a flat array, and the number of matches per vector.

        Filter ids encode the dimension, so vectors of different dimensions never collide.
        """
        codes = self.codes(unit_vectors.shape[1])
        row_indices = []
        filter_ids = []
        for code_idx, (rotation, codebooks) in enumerate(
            zip(codes.rotations, codes.books)
        ):
            blocks = (
                (unit_vectors @ rotation)
                .reshape(len(unit_vectors), _BLOCKS, -1)
                .transpose(1, 0, 2)
            )
            matched_rows, directions = list_decode(blocks @ codebooks, codes.height)
            row_indices.append(matched_rows)
            filter_ids.append(
                (unit_vectors.shape[1] << _FILTER_BITS)
                + directions * len(codes.books)
                + code_idx
            )
        row_indices = np.concatenate(row_indices)
        return np.concatenate(filter_ids)[
            np.argsort(row_indices, kind="stable")
        ], np.bincount(row_indices, minlength=len(unit_vectors))

    def sketch(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute each vector's SimHash sketch from ``SKETCH_BITS`` random hyperplanes, packed into bytes."""
        return np.packbits(
            unit_vectors @ self.codes(unit_vectors.shape[1]).planes > 0, axis=1
        )

    @property
    def sketch_distance(self) -> float:
        """Hamming distance cutoff for sketches, exceeded by only about one similar pair in 100,000."""
        flip_prob = math.acos(self.cosine) / math.pi
        return (
            SKETCH_BITS * flip_prob
            + 4.5 * math.sqrt(SKETCH_BITS * flip_prob * (1 - flip_prob))
            + 1
        )

    def codes(self, dimension: int) -> "ProductCodes":
        return _generate_product_codes(self, dimension)


@dataclass(frozen=True)
class ProductCodes:
    """Cap height, per-code rotations, codebooks of shape (block, coordinate, codeword), and sketch hyperplanes."""

    height: float
    rotations: list[np.ndarray]
    books: list[np.ndarray]
    planes: np.ndarray


def list_decode(scores: np.ndarray, height: float) -> tuple[np.ndarray, np.ndarray]:
    """Return every row and combination of one codeword per block whose total score is at least ``height``.

    ``scores`` has shape (block, row, codeword). A prefix is pruned unless the best codewords of the remaining
    blocks would bring it to the threshold, so the cost scales with the output size rather than the code size.
    """
    max_scores = scores.max(axis=2)
    rows = np.arange(scores.shape[1])
    directions = np.zeros(scores.shape[1], np.int64)
    slack = max_scores.sum(axis=0) - height
    for block_max, block_scores in zip(max_scores, scores):
        next_slack = (slack - block_max[rows])[:, None] + block_scores[rows]
        prefix, codeword = np.nonzero(next_slack >= 0)
        rows = rows[prefix]
        directions = directions[prefix] * scores.shape[2] + codeword
        slack = next_slack[prefix, codeword]
    return rows, directions


@lru_cache(maxsize=4)
def _generate_product_codes(filters: CapFilters, dimension: int) -> ProductCodes:
    padded_dim = _BLOCKS * math.ceil(max(dimension, _MIN_DIMENSION) / _BLOCKS)
    cap_fraction = min(filters.bucket / max(filters.vectors, 1), _MAX_CAP_FRACTION)
    height, upper = 0.0, 1.0
    for _ in range(30):
        mid = (height + upper) / 2
        height, upper = (
            (mid, upper)
            if collision_probability(padded_dim, mid) > cap_fraction
            else (height, mid)
        )
    num_codewords = math.ceil((_PASSES_PER_CODE / cap_fraction) ** (1 / _BLOCKS))
    num_codes = math.ceil(
        filters.meetings
        / (
            num_codewords**_BLOCKS
            * collision_probability(padded_dim, height, math.acos(filters.cosine))
        )
    )

    rng = np.random.default_rng([filters.seed, dimension])
    rotations = [
        np.linalg.qr(rng.normal(size=(padded_dim, dimension))).Q.T
        for _ in range(num_codes)
    ]
    codebooks = [
        rng.normal(size=(_BLOCKS, padded_dim // _BLOCKS, num_codewords))
        for _ in range(num_codes)
    ]
    codebooks = [
        codebook / np.linalg.norm(codebook, axis=1, keepdims=True) / math.sqrt(_BLOCKS)
        for codebook in codebooks
    ]
    return ProductCodes(
        height, rotations, codebooks, rng.normal(size=(dimension, SKETCH_BITS))
    )
