"""Find secrets in documents with built-in functions only.

Three patterns find values assigned to a password-like name, cloud access keys and long
hexadecimal strings.  A battery of randomness tests finds the rest: every long stretch of
key-like characters is read in the smallest encoding that fits it (digits, hexadecimal,
base32 or base64), and three tests ask whether its symbols look drawn at random: a
chi-squared test for equal frequencies, a runs test about the middle of the alphabet, and
the correlation of neighbours.  Random stretches have evenly spread p-values while words
and paths pile up near zero, so the share of words above any p-value can be estimated
from the counts alone; a value counts once, however often it was copied.  Each length class
gets the lowest p-value that keeps this share of false finds under ``false_share``: short
stretches, which words imitate more easily, have to look more random than long ones.

A null or empty text has no spans.  Positions count characters; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "random")
_KEYLIKE = "[A-Za-z0-9+/_-]"
_LONG = f"(?<!{_KEYLIKE}){_KEYLIKE}{{24,}}={{0,2}}"
_ALPHABETS = {
    "^[0-9]+$": "0123456789",
    "^[0-9a-f]+$": "0123456789abcdef",
    "^[0-9A-F]+$": "0123456789ABCDEF",
    "^[A-Z2-7]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
_STEPS = 50
_SPANS = "array<struct<start:int,rank:int,end:int,value:string>>"


def _located(text: Column, pattern: str, rank: int, value_group: int = 0, least: int = 0) -> Column:
    """Spans of all matches, left to right, whose group has ``least`` characters."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else whole
    found = F.filter(F.arrays_zip(whole.alias("whole"), value.alias("value"), F.split(text, pattern, -1).alias("before")), lambda x: x["whole"].isNotNull())

    def add(so_far: Column, match: Column) -> Column:
        start = so_far["at"] + F.length(match["before"])
        end = start + F.length(match["whole"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), match["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.filter(F.aggregate(found, none, add, lambda x: x["spans"]), lambda s: F.length(s["value"]) >= least)


def _when(condition: Column, spans: Column) -> Column:
    return F.when(condition, spans).otherwise(F.array().cast(_SPANS))


def _with_spans(docs: DataFrame) -> DataFrame:
    """The documents with ``base_spans`` and ``long_spans``, the stretches to be tested.

    Most texts hold no sign of a pattern; a plain search spares them the exact one.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))
    long_run = F.col("_long")
    return (
        docs.withColumn("_long", text.rlike(_LONG))
        .withColumn(
            "base_spans",
            F.concat(
                _when((text.contains(":") | text.contains("=")) & text.rlike(ASSIGNED), _located(text, ASSIGNED, 0, 2, 8)),
                _when(text.contains("AKIA"), _located(text, ACCESS, 1)),
                _when(long_run | text.rlike(HEX), _located(text, HEX, 2)),
            ),
        )
        .withColumn("long_spans", _when(long_run, _located(text, _LONG, 3)))
        .drop("_long")
    )


def _upper_tail(z: Column) -> Column:
    """Share of a normal distribution above z."""
    return 1 / (1 + F.exp(F.least(F.lit(500.0), 1.5976 * z + 0.07056 * z * z * z)))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is named."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _total(array: Column, each: Callable[[Column], Column]) -> Column:
    return F.aggregate(array, F.lit(0.0), lambda so_far, x: so_far + each(x))


def _p_value(symbols: Column) -> Column:
    """Combined p-value of symbols ``v`` of an alphabet of ``k``, each occurring ``counts`` times."""

    def sums(x: Column) -> Column:
        v, k, n = x["v"], x["k"], x["n"]
        return F.struct(
            v.alias("v"),
            k.alias("k"),
            n.alias("n"),
            (k / n * _total(x["counts"], lambda c: c * c) - n).alias("chi"),
            (_total(v, lambda s: s) / n).alias("mean"),
            _total(v, lambda s: F.when(s >= k / 2, 1.0).otherwise(0.0)).alias("high"),
            F.arrays_zip(F.slice(v, F.lit(1), F.size(v) - 1).alias("a"), F.slice(v, F.lit(2), F.size(v) - 1).alias("b")).alias("pairs"),
        )

    def scores(x: Column) -> Column:
        k, n, mean = x["k"], x["n"], x["mean"]
        spread = 2 / (9 * (k - 1))
        expected = 1 + 2 * x["high"] * (n - x["high"]) / n
        runs = 1 + _total(x["pairs"], lambda p: F.when((p["a"] >= k / 2) != (p["b"] >= k / 2), 1.0).otherwise(0.0))
        square = _total(x["v"], lambda s: (s - mean) * (s - mean))
        together = _total(x["pairs"], lambda p: (p["a"] - mean) * (p["b"] - mean))
        return F.struct(
            ((F.pow(F.greatest(x["chi"], F.lit(0.0)) / (k - 1), F.lit(1 / 3)) - 1 + spread) / F.sqrt(spread)).alias("even"),
            F.when(expected > 2, F.abs(runs - expected) / F.sqrt((expected - 1) * (expected - 2) / (n - 1))).otherwise(9.0).alias("runs"),
            F.when(x["high"] >= 0, F.coalesce(F.abs(F.try_divide(together, square)) * F.sqrt(n), F.lit(9.0))).alias("serial"),
        )

    def combined(z: Column) -> Column:
        logs = -F.log(_upper_tail(z["even"]) + 1e-30) - F.log(2 * _upper_tail(z["runs"]) + 1e-30) - F.log(2 * _upper_tail(z["serial"]) + 1e-30)
        return _let(F.greatest(logs, F.lit(0.0)), lambda x: F.exp(-x) * (1 + x + x * x / 2))

    return _let(_let(_let(symbols, sums), scores), combined)


def _symbols(value: Column) -> Column:
    """The value's characters as numbers in the smallest alphabet that holds them all."""

    def read(x: Column) -> Column:
        value, letters = x["value"], x["letters"]
        return F.struct(
            F.transform(F.split(value, ""), lambda c: F.instr(letters, c) - 1.0).alias("v"),
            F.length(letters).cast("double").alias("k"),
            F.length(value).cast("double").alias("n"),
            F.transform(F.split(letters, ""), lambda c: (F.length(value) - F.length(F.replace(value, c, F.lit("")))).cast("double")).alias("counts"),
        )

    def with_letters(value: Column) -> Column:
        letters = F.lit(_ALPHABETS[""])
        for pattern, own in reversed([x for x in _ALPHABETS.items() if x[0]]):
            letters = F.when(value.rlike(pattern), F.lit(own)).otherwise(letters)
        return F.struct(value.alias("value"), letters.alias("letters"))

    return _let(_let(F.translate(F.rtrim(value, F.lit("=")), "-_", "+/"), with_letters), read)


def randomness(value: Column) -> Column:
    """Combined p-value of the three tests; near zero for text that isn't random."""
    return F.when(F.length(value) >= 20, _p_value(_symbols(value))).otherwise(0.0)


def _length_class(value: Column) -> Column:
    return F.when(F.length(value) < 32, 0).when(F.length(value) < 64, 1).otherwise(2)


def _least_p(docs: DataFrame, false_share: float) -> list[float]:
    """For each length class, the lowest p-value from which false finds are rare enough."""
    value = F.col("value")
    step = F.least(F.lit(_STEPS - 1), F.floor(randomness(value) * _STEPS)).cast("int")
    tested = docs.select(F.explode("long_spans.value").alias("value")).select(_length_class(value).alias("kind"), step.alias("step"), F.xxhash64(value).alias("same"))
    counts = {(r["kind"], r["step"]): r["count"] for r in tested.distinct().groupBy("kind", "step").count().collect()}  # at most 3 * _STEPS rows
    least = []
    for kind in range(3):
        steps = [counts.get((kind, i), 0) for i in range(_STEPS)]
        even = sum(steps[_STEPS // 2 :]) / (_STEPS - _STEPS // 2)  # random stretches in each step
        good = [i for i in range(1, _STEPS) if sum(steps[i:]) - even * (_STEPS - i) <= false_share * sum(steps[i:])]
        least.append(good[0] / _STEPS if good else 1.0)
    return least


def find_secrets(docs: DataFrame, false_share: float = 0.05) -> DataFrame:
    """The documents with ``secret_spans``: array of (start, rank in KINDS, end, value).

    Spans are in order of start, then kind.  A stretch found only by the tests is left out
    where it overlaps one that a pattern found.  Other columns stay as they are; a column
    of the new one's name is replaced.
    """
    names = [c for c in docs.columns if c != "secret_spans"]
    ready = _with_spans(docs.select(F.struct(*[docs[c] for c in names]).alias("_row"), docs["text"].cast("string").alias("_text")))
    least = F.array(*[F.lit(x) for x in _least_p(ready, false_share)])
    fresh = lambda s: ~F.exists("base_spans", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    random = F.filter("long_spans", lambda s: fresh(s) & (randomness(s["value"]) >= F.element_at(least, _length_class(s["value"]) + 1)))
    return ready.select("_row.*", F.array_sort(F.concat("base_spans", random)).alias("secret_spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["rank"] + 1), s["start"], s["end"])), ",")


def redact(found: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The documents of ``find_secrets`` with every span of text replaced by ``mark``."""

    def cut(so_far: Column, s: Column) -> Column:
        before = F.when(s["start"] >= so_far["at"], F.concat(F.substring(F.col("text"), so_far["at"] + 1, s["start"] - so_far["at"]), F.lit(mark))).otherwise("")
        return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"), F.concat(so_far["out"], before).alias("out"))

    none = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("secret_spans", none, cut, lambda x: F.concat(x["out"], F.substring(F.col("text"), x["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("secret_spans") > 0, clean).otherwise(F.col("text"))).drop("secret_spans")
