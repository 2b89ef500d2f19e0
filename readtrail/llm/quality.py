"""Quality rules: surface statistics, and a likelihood ratio between trusted text and the corpus.

A token is a whole word, or a run of the punctuation and markup around words. Each token gives two
n-grams, which are hashed into buckets: itself, and itself together with the next. One multinomial
over the buckets is fitted to trusted documents and one to the whole corpus, and a document scores
the mean log ratio of the two over its n-grams. All of it is built-in expressions: two scans, and no
text is shuffled.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readtrail.functions.expressions import named_columns
from readtrail.llm.corpus import wrap_rows, sanitized_text

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

BUCKET_BITS = 15
MAX_TRUSTED_DOCUMENTS = 200_000

# Text like the trusted documents scores around zero or above. This leaves room for chance.
MIN_SCORE = -0.3

# Both multinomials are mixed with a uniform one that is worth this many trusted n-grams a bucket.
_SMOOTHING = 5

# Symbols stand apart: joined to a word they would make a rare token, which scores about zero.
_WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"
_TOKENS_SQL = (
    rf"regexp_extract_all(text, r'[{_WORD_CHARACTERS}]++|[^\s{_WORD_CHARACTERS}]++', 0)"
)

# A window is one number: 32 bits of hash, and below them the 31 bits of its position.
_HASH_BITS = f"{2**63 - 2**31}L"
_POSITION_BITS = f"{2**31 - 1}L"


def _let_sql(name: str, value: str, body: str) -> str:
    """SQL that computes ``value`` once. The optimiser would copy an alias into every lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _zip_with_next_sql(values: str, body: str) -> str:
    """SQL for ``body`` of each element ``one`` and the ``next``, which is null for the last."""
    return (
        f"zip_with({values}, slice({values}, 2, size({values})), (one, next) -> {body})"
    )


def _with_words(texts: DataFrame) -> DataFrame:
    """Add the ``words`` of each text and its number of ``spaces``."""
    # Splitting at one character spares the regex engine.
    spaced = reduce(
        lambda text, code: f"replace({text}, chr({code}), ' ')", range(9, 14), "text"
    )
    return texts.selectExpr("*", f"split({spaced}, ' ') AS parts").selectExpr(
        "* EXCEPT (parts)",
        "array_remove(parts, '') AS words",
        "size(parts) - 1 AS spaces",
    )


def _with_ngram_hashes(worded: DataFrame) -> DataFrame:
    """Add the hashed ``pairs`` of each word and the next, and the sorted three-word ``windows``."""
    hashes = "transform(words, word -> hash(word))"
    pairs = _let_sql("hashes", hashes, _zip_with_next_sql("hashes", "hash(one, next)"))
    window = f"(xxhash64(get(firsts, i), second) & {_HASH_BITS}) | i"
    seconds = "slice(pairs, 2, greatest(size(pairs) - 2, 0))"
    windows = _let_sql(
        "firsts", "pairs", f"transform({seconds}, (second, i) -> {window})"
    )
    return worded.selectExpr("*", f"{pairs} AS pairs").selectExpr(
        "*", f"sort_array({windows}) AS windows"
    )


def _repeated_word_count_sql() -> str:
    """SQL for how many ``words`` lie in a window that occurs twice.

    Few ``windows`` have a neighbour with the same hash. Only those are compared by their words.
    """

    def matching_neighbours(values: str, alike: str) -> str:
        pairs = _zip_with_next_sql(values, f"IF({alike}, array(one, next), NULL)")
        return f"flatten(array_compact({pairs}))"

    suspects = matching_neighbours("windows", f"(one ^ next) <= {_POSITION_BITS}")
    at = f"int(it & {_POSITION_BITS})"
    gram = " || ' ' || ".join(f"get(words, {at} + {n})" for n in range(3))
    spelled = f"struct(it & {_HASH_BITS}, {gram} AS gram, {at} AS at)"
    starts = (
        f"array_distinct({matching_neighbours('grams', 'one.gram = next.gram')}.at)"
    )
    covered = (
        f"array_distinct(flatten(transform({starts}, at -> array(at, at + 1, at + 2))))"
    )
    grams = f"sort_array(transform(array_distinct({suspects}), it -> {spelled}))"
    return _let_sql("grams", grams, f"size({covered})")


def _surface_statistics_sql() -> list[str]:
    lines = r"filter(split(text, '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]')"
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(text) - spaces",
        "n_symbols": "regexp_count(text, r'[#*$%&|<>]')",
        "n_dup_lines": _let_sql(
            "lines", lines, "size(lines) - size(array_distinct(lines))"
        ),
        "n_repeat_words": _repeated_word_count_sql(),
    }
    return [f"bigint({count}) AS {name}" for name, count in counts.items()]


def _feature_buckets_sql(bits: int) -> list[str]:
    """SQL for the bucket of ``one`` hashed token, and for that of its pair with the ``next``."""
    return [
        f"shiftrightunsigned({hashed}, {32 - bits})"
        for hashed in ("one", "hash(one, next)")
    ]


def _sample_ids(trusted: DataFrame, bound: int) -> DataFrame:
    """At most ``bound`` ids, drawn by hash. Tasks thin them out before they meet in one."""
    ids = trusted.select("doc_id").dropna().distinct()
    ticket = F.expr(f"pmod(xxhash64(doc_id), {2**53}L) / {2**53}D")
    share = 2 * bound / max(trusted.count(), 1)
    return ids.filter(ticket < share).orderBy(ticket, "doc_id").limit(bound)


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    bits: int = BUCKET_BITS,
    max_trusted: int = MAX_TRUSTED_DOCUMENTS,
) -> list[float]:
    """For ``2**bits`` buckets, the log of their probability in trusted text over that in ``docs``.

    ``trusted`` lists the ``doc_id`` of good documents. Of these, up to ``max_trusted`` make the
    target; the corpus is counted whole. Without any trusted text all ratios are zero.
    """
    ids = _sample_ids(trusted, max_trusted).withColumn("is_trusted", F.lit(True))
    neighbours = "arrays_zip(tokens, slice(tokens, 2, size(tokens)))"
    # Without lambdas, all of this runs in generated code.
    counts = (
        docs.select("doc_id", sanitized_text())
        .join(F.broadcast(ids), "doc_id", "left")
        .selectExpr("is_trusted", f"{_TOKENS_SQL} AS tokens")
        .selectExpr("is_trusted", f"inline({neighbours}) AS (one, next)")
        .selectExpr(
            "is_trusted", "hash(one) AS one", "nvl2(next, hash(next), NULL) AS next"
        )
        .selectExpr(
            "is_trusted",
            f"explode(array({', '.join(_feature_buckets_sql(bits))})) AS bucket",
        )
        .groupBy("bucket")
        .agg(*named_columns(target="count(is_trusted)", raw="count(*)"))
    )
    everything = Window.partitionBy()
    expected = F.col("raw") * (
        F.sum("target").over(everything) / F.sum("raw").over(everything)
    )
    log_ratio = F.log((F.col("target") + _SMOOTHING) / (expected + _SMOOTHING))
    found = dict(counts.select("bucket", F.round(log_ratio, 4)).collect())
    return [found.get(bucket, 0.0) for bucket in range(2**bits)]


def _mean_log_ratio_sql(log_ratios: list[float]) -> str:
    # Parsed from one string, the table reaches the plan in one call and folds to one constant.
    table = f"cast(split('{','.join(map(repr, log_ratios))}', ',') AS array<double>)"
    bits = len(log_ratios).bit_length() - 1
    ratios = _zip_with_next_sql(
        "hashes", " + ".join(f"get({table}, {it})" for it in _feature_buckets_sql(bits))
    )
    total = f"aggregate({ratios}, 0D, (total, ratio) -> total + ratio)"
    hashes = f"transform({_TOKENS_SQL}, token -> hash(token))"
    return _let_sql("hashes", hashes, f"{total} / greatest(2 * size(hashes), 1)")


def _with_quality_scores(
    texts: DataFrame, log_ratios: list[float], min_score: float
) -> DataFrame:
    figures = ", ".join(
        [*_surface_statistics_sql(), f"{_mean_log_ratio_sql(log_ratios)} AS score"]
    )
    too_repetitive = f"100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    # Behind a generator, each figure is computed once however many filters use it.
    return (
        _with_ngram_hashes(_with_words(texts))
        .selectExpr(*texts.drop("text").columns, f"inline(array(struct({figures})))")
        .withColumn("base_failed", F.expr(f"n_words < {MIN_WORDS} OR {too_repetitive}"))
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
        .selectExpr("* EXCEPT (score)", "score")
    )


def score_quality(
    docs: DataFrame, log_ratios: list[float], min_score: float = MIN_SCORE
) -> DataFrame:
    """Each row's ``doc_id``, surface statistics, verdicts and ``score``.

    Words lie between ASCII white space. A document has ``base_failed`` with fewer than 50 words, or
    with over half of them in repeated three-word windows. It is ``kept`` if it has not failed so
    and scores at least ``min_score``. A null or empty text has no words, scores zero and fails.
    Rows are judged one by one, so copies, repeated rows and rows without an id each get their
    verdict.
    """
    return _with_quality_scores(
        docs.select("doc_id", sanitized_text()), log_ratios, min_score
    )


def filter_by_quality(
    docs: DataFrame, log_ratios: list[float], min_score: float = MIN_SCORE
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all their columns unchanged."""
    return (
        _with_quality_scores(wrap_rows(docs, sanitized_text()), log_ratios, min_score)
        .filter("kept")
        .select("row.*")
    )
