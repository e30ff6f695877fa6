"""A keyed permutation of an integer range of any size, computed without a lookup table or a sort."""

import hashlib

import numpy as np

_NUM_ROUNDS = 8


def permute(indices: np.ndarray, domain_size: int, key: str) -> np.ndarray:
    """Map `indices` through the permutation of `range(domain_size)` determined by `key`.

    A Feistel network permutes integers of an even bit width. Out-of-range outputs are re-encrypted until they
    fall within the domain (cycle walking), which keeps the mapping bijective (Black and Rogaway,
    "Ciphers with Arbitrary Finite Domains", 2002). This takes at most four iterations on average.
    """
    if len(indices) and not 0 <= indices.min() <= indices.max() < domain_size:
        raise ValueError(f"only the numbers from 0 to {domain_size - 1} are permuted")
    half_bits = max(((domain_size - 1).bit_length() + 1) // 2, 1)
    subkeys = np.frombuffer(
        hashlib.blake2b(key.encode(), digest_size=8 * _NUM_ROUNDS).digest(), "<u8"
    )
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        permuted[pending] = _apply_feistel_network(
            permuted[pending], half_bits, subkeys
        )
        pending = pending[permuted[pending] >= domain_size]
    return permuted.astype(np.int64)


def _apply_feistel_network(
    values: np.ndarray, half_bits: int, subkeys: np.ndarray
) -> np.ndarray:
    half_mask = (1 << half_bits) - 1
    left = values >> half_bits
    right = values & half_mask
    for subkey in subkeys:
        left, right = right, left ^ (_mix64(right ^ subkey) & half_mask)
    return left << half_bits | right


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
