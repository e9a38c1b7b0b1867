"""Detect secrets in text using only Spark SQL expressions, without a shuffle.

Regular expressions match the known kinds. Any other long token is scored by two character-level Markov models, trained
on random strings and on ordinary identifiers, and is reported if it is much more likely under the random-string model.
"""

import json
import math
import string
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    flatten,
    from_json,
    get,
    initcap,
    isnotnull,
    least,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    replace,
    right,
    rtrim,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.frames import bounded_sample, let, with_struct_fields

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_STRING = "[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")

_MIN_ASSIGNED_VALUE_LENGTH = 6
_TOKEN = "[A-Za-z0-9+/_-]"

# Classes of characters with similar statistics. Rare transitions are smoothed with class-level probabilities.
_CHAR_CLASSES = (
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "AEIOUY",
    "BCDFGHJKLMNPQRSTVWXZ",
    string.digits,
    "+",
    "/_-",
)
_CLASS_BY_CHAR = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
_CLASS_MIXTURE_WEIGHT = 0.5

# Words that are common in identifiers regardless of the corpus language.
_CODE_WORDS = """
    abstract account adapter address application array buffer build cache callback check class client column config
    connection context controller count create database default delete document error event exception export factory
    field file format function handler http index input instance item java json key length library list load lock
    manager max message method module name network number object options output package parse path project property
    provider public query queue read request response result schema script server service session size source stream
    string style system table test thread timestamp type update user util value version view window worker write
""".split()

_SUM_BLOCK = 128


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) of ASCII transitions, indexed by ``128 * first + second``."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the log-likelihood ratio of an ASCII token, which is positive if the token looks random."""
        ratios = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        return aggregate(
            _transitions(token),
            lit(0.0),
            lambda acc, transition: acc + get(ratios, transition),
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains to ``samples``, which has a ``token`` column and an ``is_random`` label.

    Rows with nulls and tokens with characters outside the secret alphabet are ignored. Unless both labels are present,
    the model is neutral and reports nothing. At most 2 * 128 * 128 transition counts are collected to the driver.
    """
    valid_samples = samples.filter(
        col("is_random").isNotNull() & col("token").rlike(rf"\A{_TOKEN}+\z")
    )
    transitions = valid_samples.select(
        "is_random", explode(_transitions(col("token"))).alias("step")
    )
    counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for is_random, transition, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][chr(transition // 128), chr(transition % 128)] = count
    ratios = [0.0] * (128 * 128)
    if all(counts.values()):
        random_logp = _log_probabilities(counts[True])
        ordinary_logp = _log_probabilities(counts[False])
        for src, dst in random_logp:
            ratios[128 * ord(src) + ord(dst)] = round(
                random_logp[src, dst] - ordinary_logp[src, dst], 3
            )
    return RandomnessModel(tuple(ratios))


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = 100, random_strings: int = 4000
) -> DataFrame:
    """Generate synthetic labelled samples for use when no manually reviewed ones are available.

    Ordinary identifiers are built in common naming styles from the words of at most ``max_documents`` documents and
    from common programming words. Random samples are ``random_strings`` digests, each in the encodings typical of keys.
    """
    sampled = docs.select("doc_id", "text").join(
        bounded_sample(docs.select("doc_id"), max_documents), "doc_id", "semi"
    )
    phrases = regexp_extract_all(lower("text"), lit("[a-z]++(?: [a-z]++){0,2}"), 0)
    seeds = docs.sparkSession.range(0, random_strings, 1, 1)
    code_words = split(lit(" ".join(_CODE_WORDS)), " ")
    words = [
        get(code_words, pmod(F.hash("id", lit(i)), lit(len(_CODE_WORDS))))
        for i in range(3)
    ]
    negatives = sampled.select(explode(phrases).alias("phrase")).union(
        seeds.select(concat_ws(" ", *words))
    )
    negatives = negatives.select(
        explode(_identifier_variants(col("phrase"))), lit(False)
    )
    positives = seeds.select(explode(_random_strings(col("id"))), lit(True))
    return negatives.union(positives).toDF("token", "is_random")


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_score: float = 10.0,
) -> DataFrame:
    """Add ``secrets``, an array of (``start``, ``kind``, ``end``) structs sorted by start, then in ``KINDS`` order.

    Positions are zero-based code point offsets, and the end is exclusive. Spans of the same kind do not overlap; spans
    of different kinds may. ``assign`` matches a credential keyword assigned a value of six or more characters,
    ``access`` an access key id and ``hex`` 24 or more hexadecimal digits. ``random`` matches any other token of at
    least ``min_length`` characters with a log-likelihood ratio of at least ``min_score``. Null or empty text has no
    spans.
    """

    def has_min_value_length(match: Column) -> Column:
        return (
            length(regexp_extract(match, ASSIGNMENT, 2)) >= _MIN_ASSIGNED_VALUE_LENGTH
        )

    def looks_random(token: Column) -> Column:
        return (model.score(token) >= min_score) & ~token.rlike(
            f"^(?:{ACCESS_KEY}|{HEX_STRING})$"
        )

    rules = [
        (ASSIGNMENT, has_min_value_length),
        (ACCESS_KEY, isnotnull),
        (HEX_STRING, isnotnull),
        (f"(?<!{_TOKEN}){_TOKEN}{{{min_length},}}", looks_random),
    ]
    text = coalesce("text", lit(""))
    spans = sort_array(
        concat(*(_match_spans(text, kind, *rule) for kind, rule in enumerate(rules)))
    )
    secrets = transform(
        spans, lambda span: span.withField("kind", get(lit(list(KINDS)), span.kind))
    )
    return with_struct_fields(docs, struct(secrets.alias("secrets")))


def _match_spans(
    text: Column, kind: int, pattern: str, accept: Callable[[Column], Column]
) -> Column:
    """Return the spans of accepted matches, using prefix sums of gap and match lengths to avoid rescanning the text."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = let(
            zip_with(gaps, matches, lambda gap, m: length(gap) + length(m)),
            _running_totals,
        )
        spans = zip_with(
            matches,
            ends,
            lambda m, end: when(accept(m), make_span(end - length(m), end)),
        )
        return when(size(matches) > 0, array_compact(spans)).otherwise(array())

    def make_span(start: Column, end: Column) -> Column:
        return struct(start.alias("start"), lit(kind).alias("kind"), end.alias("end"))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _running_totals(amounts: Column) -> Column:
    """Return the prefix sums of a non-empty array, computed in blocks because each append copies the array."""

    def prefix_sums(initial: Column, values: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def get_block(start: Column) -> Column:
        positions = sequence(start, least(start + _SUM_BLOCK - 1, size(amounts)))
        return transform(positions, lambda position: element_at(amounts, position))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda blk: aggregate(blk, lit(0), lambda acc, x: acc + x)
        )
        bases = F.slice(prefix_sums(lit(0), totals), 1, size(blocks))
        return flatten(
            zip_with(
                bases,
                blocks,
                lambda base, blk: F.slice(prefix_sums(base, blk), 2, _SUM_BLOCK),
            )
        )

    return let(
        transform(sequence(lit(1), size(amounts), lit(_SUM_BLOCK)), get_block),
        scan_blocks,
    )


def _transitions(token: Column) -> Column:
    def encode_bigrams(codes: Column) -> Column:
        return array_compact(
            transform(codes, lambda code, index: 128 * code + get(codes, index + 1))
        )

    return let(transform(split(token, ""), lambda char: F.ascii(char)), encode_bigrams)


def _log_probabilities(
    counts: Mapping[tuple[str, str], int],
) -> dict[tuple[str, str], float]:
    """Return log probabilities from an equal mixture of the character and class chains, both with add-one smoothing."""
    char_totals = Counter()
    class_counts = Counter()
    class_totals = Counter()
    for (src, dst), count in counts.items():
        char_totals[src] += count
        class_counts[_CLASS_BY_CHAR[src], _CLASS_BY_CHAR[dst]] += count
        class_totals[_CLASS_BY_CHAR[src]] += count

    def log_probability(src: str, dst: str) -> float:
        src_cls = _CLASS_BY_CHAR[src]
        dst_cls = _CLASS_BY_CHAR[dst]
        class_prob = (
            (class_counts[src_cls, dst_cls] + 1)
            / (class_totals[src_cls] + len(_CHAR_CLASSES))
            / len(dst_cls)
        )
        char_prob = (counts[src, dst] + class_prob) / (char_totals[src] + 1)
        return math.log(
            _CLASS_MIXTURE_WEIGHT * class_prob + (1 - _CLASS_MIXTURE_WEIGHT) * char_prob
        )

    return {
        (src, dst): log_probability(src, dst)
        for src in _CLASS_BY_CHAR
        for dst in _CLASS_BY_CHAR
    }


def _identifier_variants(phrase: Column) -> Column:
    """Return the phrase in each naming style and between ASCII dividers, plus a number like an id or timestamp."""

    def join_words(words: Column, separator: str) -> Column:
        return replace(words, lit(" "), lit(separator))

    number = shiftrightunsigned(xxhash64(phrase), 24).cast("string")
    return array(
        *(join_words(phrase, separator) for separator in ("", "_", "-", "/")),
        *(join_words(upper(phrase), separator) for separator in ("", "_")),
        join_words(initcap(phrase), ""),
        concat(join_words(initcap(phrase), ""), right(number, lit(2))),
        replace(initcap(phrase), lit(" "), right(number, lit(1))),
        concat_ws(
            "-", join_words(phrase, "_"), left(number, lit(4)), right(number, lit(2))
        ),
        concat(lit("+--+-"), join_words(phrase, "__"), lit("//")),
        join_words(initcap(phrase), "+"),
        number,
    )


def _random_strings(seed: Column) -> Column:
    digest = sha2(seed.cast("string"), 256)
    base64 = rtrim(F.base64(unhex(digest)), lit("="))
    alnum = translate(base64, "+/", "")
    half = left(digest, lit(32))
    return array(
        half,
        upper(half),
        base64,
        translate(base64, "+/", "-_"),
        alnum,
        lower(alnum),
        upper(alnum),
    )
