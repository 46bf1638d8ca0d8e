"""Integer encoding of k-mers. Codes preserve lexicographic order and take eight bytes each in a shuffle."""

from dataclasses import dataclass
from itertools import product

import numpy as np

from strandline.functions.arrays import CodePointArray, translate

BASES = "ACGT"
RESIDUES = "ACDEFGHIKLMNPQRSTVWY"
UNKNOWN_SYMBOL = 255
_BYTE_TO_BASES = np.frombuffer(
    "".join(map("".join, product(BASES, repeat=4))).encode(), np.uint32
)


def encode_symbols(code_points: np.ndarray, alphabet: str) -> np.ndarray:
    """Map each character to its alphabet index, ignoring case, or to `UNKNOWN_SYMBOL` if it is not in the alphabet."""
    table = bytearray([UNKNOWN_SYMBOL]) * 256
    for index, char in enumerate(alphabet):
        table[ord(char)] = table[ord(char.lower())] = index
    return translate(code_points, bytes(table))


def encode_windows(symbols: np.ndarray, width: int, symbol_bits: int) -> np.ndarray:
    """Bit-pack each sliding window of `width` symbols into an integer, in about log2(width) array passes."""
    if width == 1 or len(symbols) < width:
        return symbols[width - 1 :]
    half_width = width // 2
    half_codes = encode_windows(symbols, half_width, symbol_bits)
    n_windows = len(symbols) - width + 1
    codes = half_codes[:n_windows].astype(
        np.min_scalar_type((1 << width * symbol_bits) - 1)
    )
    codes <<= half_width * symbol_bits
    codes |= half_codes[half_width : half_width + n_windows]
    if width % 2:
        codes <<= symbol_bits
        codes |= symbols[width - 1 :]
    return codes


def any_in_window(flags: np.ndarray, width: int) -> np.ndarray:
    """Return whether any flag is set in each sliding window of `width` flags."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        flags = flags[:-step] | flags[step:]
        covered += step
    return flags


def reverse_complement_codes(codes: np.ndarray, k: int) -> np.ndarray:
    """Return the reverse complements of encoded DNA k-mers."""
    rc_codes = (~codes).astype(np.uint64).byteswap()
    for shift, mask in (
        (4, np.uint64(0x0F0F0F0F0F0F0F0F)),
        (2, np.uint64(0x3333333333333333)),
    ):
        rc_codes = (rc_codes >> shift) & mask | (rc_codes & mask) << shift
    return (rc_codes >> (64 - 2 * k)).view(np.int64)


@dataclass(frozen=True)
class Kmers:
    """K-mer encoder. With `both_strands`, a k-mer and its reverse complement share one canonical code."""

    k: int
    alphabet: str
    both_strands: bool

    def __post_init__(self):
        if not 2 <= self.k <= 62 // self.bits:
            raise ValueError(
                f"k must lie between 2 and {62 // self.bits}, not {self.k}"
            )

    @classmethod
    def of_dna(cls, k: int) -> "Kmers":
        """Create an encoder for canonical (strand-independent) DNA k-mers."""
        return cls(k, BASES, both_strands=True)

    @classmethod
    def of_protein(cls, k: int) -> "Kmers":
        """Create an encoder for k-mers of the 20 standard amino acids."""
        return cls(k, RESIDUES, both_strands=False)

    @property
    def bits(self) -> int:
        """Number of bits per encoded symbol."""
        return (len(self.alphabet) - 1).bit_length()

    def windows(self, sequences: CodePointArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's code and a mask of valid k-mers: those within one sequence with no unknown symbols."""
        symbols = encode_symbols(sequences.points, self.alphabet)
        is_unknown = symbols == UNKNOWN_SYMBOL
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[1:-1] = is_unknown[:-1] | is_unknown[1:]
        is_boundary[sequences.offsets] = True
        symbols = symbols & ((1 << self.bits) - 1)
        codes = encode_windows(symbols, self.k, self.bits)
        if self.both_strands:
            np.minimum(
                codes,
                encode_windows(3 - symbols[::-1], self.k, self.bits)[::-1],
                out=codes,
            )
        return codes.astype(np.uint64, copy=False).view(np.int64), ~any_in_window(
            is_boundary[1:-1], self.k - 1
        )

    def codes(self, sequences: CodePointArray) -> np.ndarray:
        """Return the codes of all valid k-mers in the sequences, including duplicates."""
        codes, valid = self.windows(sequences)
        return codes[valid]

    def codes_by_text(
        self, sequences: CodePointArray, mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence index and code of each valid k-mer, optionally filtering start positions by `mask`."""
        codes, valid = self.windows(sequences)
        if mask is not None:
            valid &= mask
        lengths = sequences.lengths
        return (
            np.repeat(np.arange(len(lengths)), lengths)[: len(valid)][valid],
            codes[valid],
        )


def decode_kmers(codes: np.ndarray, k: int) -> CodePointArray:
    """Decode DNA k-mer codes into base sequences."""
    code_bytes = codes.astype(">u8").view(np.uint8)
    bases = _BYTE_TO_BASES[code_bytes].view(np.uint8).reshape(len(codes), 32)
    return CodePointArray(bases[:, 32 - k :].ravel(), np.arange(len(codes) + 1) * k)


def reverse_complement_bases(code_points: np.ndarray) -> np.ndarray:
    """Return the reverse complement of upper-case bases. Non-ACGT characters are their own complement."""
    complement = translate(code_points, bytes.maketrans(b"ACGT", b"TGCA"))
    return (
        complement
        if code_points.dtype == np.uint8
        else np.where(code_points < 128, complement, code_points)
    )[::-1]
