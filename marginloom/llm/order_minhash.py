"""Order MinHash: locality-sensitive hashing for edit distance (Marçais et al., 2019).

A text is a sequence of k-mers, each tagged with its occurrence number so that repeats are distinct.
Each signature slot applies its own random permutation, selects the first few k-mers, restores their
text order and hashes the tuple. Two texts match in a slot only if they share the selected k-mers in
the same order.

The permutations are rotations of a single hash ring, so a text is sorted once rather than once per
slot. Everything is a row-level Spark expression, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from marginloom.llm.text import WORD_PATTERN, let, extract_matches

# Each k-mer is packed into a long: a 33-bit hash, then 31 low bits that fit any array index.
_POSITION_BITS = 31
_POSITION_MASK = f"{2**_POSITION_BITS - 1}L"
_HASH_MASK = f"{-(2**_POSITION_BITS)}L"


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of ``slots`` hashes, each over ``tuple_size`` k-mers of ``k`` units.

    ``unit`` is the regex for one unit: a word by default, or ``(?s).`` for a character.
    """

    k: int = 2
    tuple_size: int = 2
    slots: int = 64
    unit: str = WORD_PATTERN
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.slots) < 1:
            raise ValueError("k, tuple_size and slots must be positive")

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite the ``signature`` column of ``docs``, preserving duplicate rows."""
        return docs.withColumn("signature", self.signature("text"))

    def signature(self, text: str) -> Column:
        """Return the signature of the full text as an array of 32-bit hashes.

        A text with fewer than ``k`` units is a single k-mer. Null, empty and blank texts have the
        same signature.
        """
        units = ", ".join(f"get(units, i + {offset})" for offset in range(self.k))
        first_index = _count_below("kmers", f"kmer & {_HASH_MASK}")
        occurrence = (
            f"if((get(kmers, i - 1) ^ kmer) & {_HASH_MASK} = 0, i - {first_index}, 0)"
        )
        origins = (
            f"{slot * 2**64 // self.slots - 2**63}L" for slot in range(self.slots)
        )
        return expr(
            let(
                f"transform(array({', '.join(origins)}), origin -> {self._slot()})",
                units=extract_matches(text, self.unit),
                kmers=f"""sort_array(transform(sequence(0, greatest(size(units) - {self.k}, 0)),
                    i -> xxhash64({units}) & {_HASH_MASK} | i))""",
                strides="""transform(sequence(int(log2(size(kmers) + 0.5D)), 0),
                    bit -> shiftleft(1, bit))""",
                ring=f"""sort_array(transform(kmers, (kmer, i) ->
                    xxhash64(kmer & {_HASH_MASK} | {occurrence}, {self.seed}L) & {_HASH_MASK}
                    | kmer & {_POSITION_MASK}))""",
            )
        )

    def _slot(self) -> str:
        """Build SQL that hashes the k-mers following ``origin`` on the ring, in text order."""
        hash_bits = 64 - _POSITION_BITS
        rotated = (
            f"shiftleft(kmer, {hash_bits}) | shiftrightunsigned(kmer, {_POSITION_BITS})"
        )
        hashes = f"transform(in_order, kmer -> kmer & {2**hash_bits - 1}L)"
        return let(
            f"int(shiftright(xxhash64({hashes}), 32))",
            lowest=_count_below("ring", "origin"),
            picked=f"""transform(sequence(0, least({self.tuple_size}, size(ring)) - 1),
                i -> ring[(lowest + i) % size(ring)])""",
            in_order=f"sort_array(transform(picked, kmer -> ({rotated}) ^ {-(2**63)}L))",
        )


def _count_below(sorted_array: str, value: str) -> str:
    """Build SQL that counts the elements less than ``value`` using binary search.

    Requires ``strides``, an array of descending powers of two, to be in scope.
    """
    return f"""aggregate(strides, 0, (below, stride) ->
        if(get({sorted_array}, below + stride - 1) < ({value}), below + stride, below))"""


def signature_similarity(left: str, right: str) -> Column:
    """Return the fraction of slots (0 to 1) in which two signatures match."""
    matches = f"filter(zip_with({left}, {right}, (a, b) -> a = b), same -> same)"
    return expr(f"size({matches}) / size({left})")


def as_hex(signature: str) -> Column:
    """Format a signature as a hex string with eight digits per slot."""
    digits = f"transform({signature}, slot -> lpad(hex(slot & {2**32 - 1}L), 8, '0'))"
    return expr(f"lower(array_join({digits}, ''))")
