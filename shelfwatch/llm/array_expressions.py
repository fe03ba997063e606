"""Regex match offsets and prefix scans for text spans, composed from Spark built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once for all uses in ``body``, even inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def exclusive_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an int array, with an initial value of 0.

    Appending one element at a time would copy the result array at every step. Using blocks of
    size sqrt(n) keeps the runtime to seconds for a text with 100,000 matches.
    """

    def scan(values: Column) -> Column:
        block_size = F.sqrt(F.size(values)).cast("int") + 1

        def fold_block(initial: Column, block: Column, length: Column) -> Column:
            return F.aggregate(
                F.slice(values, block * block_size + 1, length), initial, combine
            )

        def scan_blocks(block_prefixes: Column) -> Column:
            def compute_prefix(_: Column, index: Column) -> Column:
                block = (index / block_size).cast("int")
                return fold_block(block_prefixes[block], block, index % block_size)

            return F.transform(values, compute_prefix)

        block_prefixes = F.aggregate(
            F.sequence(F.lit(0), block_size - 1),
            F.array(F.lit(0)).cast("array<int>"),
            lambda acc, block: F.array_append(
                acc, fold_block(acc[block], block, block_size)
            ),
        )
        return let(block_prefixes, scan_blocks)

    return let(numbers, scan)


def find_matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as ``(content, start)`` structs.

    The pattern must not match the empty string. Offsets are in code points and are derived from
    match and gap lengths, so the text is searched twice if it has a match and once otherwise.
    """

    def locate_matches(matches: Column, gap_lengths: Column) -> Column:
        def attach_offsets(gap_starts: Column) -> Column:
            return F.transform(
                matches,
                lambda match, i: F.struct(
                    match.alias("content"),
                    (gap_starts[i] + gap_lengths[i]).alias("start"),
                ),
            )

        segment_lengths = F.transform(
            matches, lambda match, i: gap_lengths[i] + F.length(match)
        )
        return let(
            exclusive_scan(segment_lengths, lambda acc, x: acc + x), attach_offsets
        )

    def locate_if_matched(matches: Column) -> Column:
        gap_lengths = F.transform(F.split(text, pattern), lambda gap: F.length(gap))
        matches_with_offsets = let(
            gap_lengths, lambda lengths: locate_matches(matches, lengths)
        )
        return F.when(F.size(matches) > 0, matches_with_offsets).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_if_matched)
