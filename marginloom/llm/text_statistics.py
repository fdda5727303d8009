"""Text statistics (counts and ratios) as native Spark expressions, without UDFs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from marginloom.functions.expressions import is_in, literal
from marginloom.llm.text import WORD_PATTERN, let, extract_matches

# The most common function words in English, German, French and Spanish, one line per language.
STOP_WORDS = frozenset(
    """the of and to a in is that it for was on with as be by are this at from have not
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par sur pas au avec
    de la que el en y los del se las por un para con no una su al es lo""".split()
)


def _count_characters(character_class: str) -> str:
    return f"length(ink) - length(regexp_replace(ink, {literal(character_class + '+')}, ''))"


def _words_in_repeated_windows() -> str:
    """Build SQL that counts the words covered by repeated trigrams.

    Trigrams are suffixed with their position and sorted, which makes duplicates adjacent.
    """
    covered_count = let(
        "size(array_distinct(flatten(transform(starts, i -> array(i, i + 1, i + 2)))))",
        tagged="""sort_array(transform(sequence(0, size(words) - 3),
            i -> concat_ws(' ', words[i], words[i + 1], words[i + 2], CAST(i AS string))))""",
        windows="transform(tagged, entry -> substring_index(entry, ' ', 3))",
        starts="""transform(
            filter(tagged, (entry, i) ->
                windows[i] <=> get(windows, i - 1) OR windows[i] <=> get(windows, i + 1)),
            entry -> CAST(substring_index(entry, ' ', -1) AS int))""",
    )
    return f"if(size(words) < 4, 0, {covered_count})"


def _count_expressions(stop_words: Iterable[str]) -> dict[str, str]:
    """Return the SQL expression for each count.

    The expressions reference ``words``, ``ink`` (the concatenated words) and the non-blank ``lines``.
    """
    bullet_pattern = literal(r"^\s*+[-*•‣◦]\s")
    # Count distinct words per 100-word chunk; otherwise every long text would look repetitive.
    chunked_hashes = "transform(words, (word, i) -> xxhash64(word, i DIV 100))"
    return {
        "n_words": "size(words)",
        "word_chars": "length(ink)",
        "n_distinct_words": f"size(array_distinct({chunked_hashes}))",
        "n_stop_words": f"size(filter(words, word -> {is_in('lower(word)', sorted(stop_words))}))",
        "n_repeat_words": _words_in_repeated_windows(),
        "n_symbols": _count_characters("[#*$%&|<>]"),
        "n_non_letters": _count_characters(r"\P{L}"),
        "n_capitals": _count_characters(r"\p{Lu}"),
        "n_digits": _count_characters("[0-9]"),
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_bullet_lines": f"size(filter(lines, line -> line RLIKE {bullet_pattern}))",
        "n_ellipsis_lines": """size(filter(transform(lines, line -> rtrim(' \\t\\r', line)),
            line -> endswith(line, '...') OR endswith(line, '…')))""",
    }


# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


def text_statistics(
    names: Iterable[str], text: str = "text", stop_words: Iterable[str] = STOP_WORDS
) -> Column:
    """Return a struct of the requested statistics, computing only the counts they need.

    Null text is treated as empty, and a ratio with a zero denominator is 0.
    """
    count_exprs = _count_expressions(stop_words)
    requested = {name: RATIOS.get(name, (name,)) for name in names}
    required_counts = dict.fromkeys(
        count for counts in requested.values() for count in counts
    )
    if unknown := required_counts.keys() - count_exprs.keys():
        raise ValueError(f"unknown text statistics: {', '.join(sorted(unknown))}")
    count_fields = ", ".join(
        f"CAST({count_exprs[count]} AS bigint) AS {count}" for count in required_counts
    )
    fields = ", ".join(
        f"{_statistic_from_counts(*counts)} AS {name}"
        for name, counts in requested.items()
    )
    return expr(
        let(
            f"struct({fields})",
            body=f"coalesce({text}, '')",
            words=extract_matches("body"),
            ink="array_join(words, '')",
            lines=f"filter(split(body, '\\n'), line -> line RLIKE {literal(WORD_PATTERN)})",
            counts=f"struct({count_fields})",
        )
    )


def _statistic_from_counts(count: str, denominator: str | None = None) -> str:
    return (
        f"counts.{count} / greatest(counts.{denominator}, 1)"
        if denominator
        else f"counts.{count}"
    )
