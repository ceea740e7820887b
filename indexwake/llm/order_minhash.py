"""Order MinHash: locality-sensitive fingerprints for edit distance (Marçais et al., 2019).

Standard MinHash treats a text as a set. Order MinHash numbers each occurrence of a repeated k-mer
to capture counts, and hashes the few smallest k-mers together in text order to capture ordering.

The numbered k-mers are sorted once into a hash ring. Each fingerprint entry starts at a different
point on the ring, which acts as another random permutation and needs only a binary search to find
its smallest k-mers. Everything runs as row-level Spark expressions, with no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from indexwake.functions.sql import quoted, string_literal
from indexwake.llm.documents import get_passthrough_columns, bind_variables

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHARACTER_PATTERN = r"(?s)."
# Matches up to five letters or digits, trailing consonants, and one more code point. A short word
# is one token, as is each character of a script without spaces. Token boundaries in long runs are
# content-defined, so they resynchronize soon after an edit.
SUBWORD_PATTERN = (
    r"(?s)[0-9A-Za-z\xC0-\u07FF]{0,5}[1-7b-df-hj-np-tv-xzB-DF-HJ-NP-TV-XZ]{0,6}."
)

# Each k-mer is packed into a long: hash in the high bits, text position in the low bits.
_POSITION_BITS = 28
_POSITION_MASK = f"{2**_POSITION_BITS - 1}L"
_HASH_MASK = f"{-(2**_POSITION_BITS)}L"
_HASH_BITS = 63 - _POSITION_BITS


def fingerprint_documents(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), **options
) -> DataFrame:
    """Return the ``keep`` columns and each text's :func:`order_minhash` as ``fingerprint``.

    Every row is fingerprinted from its full text, regardless of its id or any duplicates. Null text
    is treated as empty. An existing ``fingerprint`` column is replaced, and empty input returns an
    empty result.
    """
    passthrough_columns = map(quoted, get_passthrough_columns(keep, ["fingerprint"]))
    return docs.selectExpr(
        *passthrough_columns, f"{order_minhash('text', **options)} AS fingerprint"
    )


def order_minhash(
    text: str,
    k: int = 2,
    tuple_size: int = 2,
    entries: int = 64,
    token: str = SUBWORD_PATTERN,
) -> str:
    """Build SQL for a fingerprint of ``entries`` integers, each hashing ``tuple_size`` k-mers.

    A k-mer is ``k`` consecutive matches of the ``token`` regex. Texts with the same tokens have the
    same fingerprint. Fewer than ``k`` tokens form a single k-mer, so all texts with no tokens share
    a fingerprint. If there are fewer than ``tuple_size`` k-mers, each tuple uses all of them.

    ``SUBWORD_PATTERN`` covers every code point, in any script, at a fifth of the cost of
    ``CHARACTER_PATTERN``.
    """
    if min(k, tuple_size, entries) < 1:
        raise ValueError("k, the tuple size and the number of entries must be positive")
    tokens = f"regexp_extract_all(coalesce({text}, ''), {string_literal(token)}, 0)"
    kmers = f"""transform(
        sequence(1, greatest(size(tokens) - {k - 1}, 1)),
        place -> xxhash64(slice(tokens, place, {k})) & {_HASH_MASK} | place)"""
    powers_of_two = ", ".join(str(2**bit) for bit in reversed(range(_POSITION_BITS)))
    # After sorting, equal k-mers are adjacent and in text order. The first occurrence keeps its hash.
    occurrence = f"n - {_count_below('kmers', f'kmer & {_HASH_MASK}')}"
    numbered_kmers = f"""transform(kmers, (kmer, n) -> IF(
        get(kmers, n - 1) >= (kmer & {_HASH_MASK}),
        xxhash64(kmer & {_HASH_MASK}, {occurrence}) & {_HASH_MASK} | kmer & {_POSITION_MASK},
        kmer))"""
    origins = ", ".join(
        f"{entry * 2**64 // entries - 2**63}L" for entry in range(entries)
    )
    start_indices = (
        f"transform(array({origins}), origin -> {_count_below('ring', 'origin')})"
    )
    return bind_variables(
        f"transform({start_indices}, smallest -> {_tuple_hash('smallest')})",
        tokens=f"transform({tokens}, token -> xxhash64(token))",
        kmers=f"sort_array({kmers})",
        strides=f"filter(array({powers_of_two}), stride -> stride <= size(kmers))",
        ring=f"sort_array({numbered_kmers})",
        members=f"sequence(0, least({tuple_size}, size(ring)) - 1)",
    )


def fingerprint_similarity(left: str, right: str) -> str:
    """Build SQL for the fraction of matching entries in two fingerprints; null if either is null."""
    return f"size(filter(zip_with({left}, {right}, (a, b) -> a = b), same -> same)) / size({left})"


def fingerprint_to_hex(fingerprint: str) -> str:
    """Build SQL that formats a fingerprint as a hex string, with eight digits per entry."""
    hex_entries = (
        f"transform({fingerprint}, entry -> lpad(hex(entry & {2**32 - 1}L), 8, '0'))"
    )
    return f"lower(array_join({hex_entries}, ''))"


def _tuple_hash(start_index: str) -> str:
    """Build SQL that takes k-mers from the ring at ``start_index`` and hashes them in text order."""
    selected_kmers = (
        f"transform(members, member -> ring[({start_index} + member) % size(ring)])"
    )
    keyed_by_position = f"""transform({selected_kmers}, kmer -> shiftleft(kmer & {_POSITION_MASK}, {_HASH_BITS})
        | shiftrightunsigned(kmer, {64 - _HASH_BITS}))"""
    return f"hash(transform(sort_array({keyed_by_position}), kmer -> kmer & {2**_HASH_BITS - 1}L))"


def _count_below(sorted_array: str, value: str) -> str:
    """Build SQL that counts the elements less than ``value`` using binary search."""
    return f"""aggregate(strides, 0, (below, stride) ->
        IF(get({sorted_array}, below + stride - 1) < ({value}), below + stride, below))"""
