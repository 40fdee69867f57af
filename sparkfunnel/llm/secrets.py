"""Secrets in text: known shapes, and strings that pass a battery of randomness tests.

Everything here is a DataFrame expression.  Known shapes are assignments to names such as
``password`` or ``token``, cloud access keys and long hexadecimal runs.  Any other long run of key
characters is tested for randomness over the alphabet of the encoding that it seems to use:

* chi-squared test of equal letter frequencies,
* runs test of the upper against the lower half of the alphabet,
* serial correlation of neighbouring letters.

Real keys pass all three up to chance, so their smallest p-value (times three) is that of a true
null hypothesis.  Strings whose p-values the Benjamini-Hochberg rule rejects are taken for ordinary
text; of those dismissed, at most ``dismissal_rate`` are expected to be keys.  The rule is applied
per length band, because the tests tell more about long strings than about short ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfunnel.functions.numeric import normal_two_sided_tail, normal_upper_tail
from sparkfunnel.sources.writers import stored

#: Pattern and the shortest value (its last group) that counts, in the order that breaks ties.
SHAPES = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
_KEY_CHARACTERS = r"[A-Za-z0-9+/_-]{20,}"
#: No encoding uses + or / together with - or _, so a run with both is cut at either pair.
_URL_SAFE, _STANDARD = r"[A-Za-z0-9_-]{20,}", r"[A-Za-z0-9+/]{20,}"
#: Encodings by alphabet, the narrowest first; each needs both digits and letters, or both cases.
_ENCODINGS = [
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    (r"^[0-9A-Za-z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    (r"^[0-9A-Za-z+/]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/"),
    (r"^[0-9A-Za-z_-]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz_-"),
]
#: P-values are compared in steps of exp(-1/8), down to exp(-90).
_STEPS, _LAST_STEP = 8.0, 720
_SPAN = "struct<start:int,stop:int,value:string>"


def spans(text: Column, pattern: str, group: int, shortest: int) -> Column:
    """Start, end (exclusive) and text of the leftmost non-overlapping matches of ``pattern``, in code
    points, of which ``group`` has at least ``shortest`` characters."""
    each = F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    none = F.array().cast(f"array<{_SPAN}>")
    start = lambda acc, m: acc["at"] + F.length(m["before"])
    stop = lambda acc, m: start(acc, m) + F.length(m["match"])
    found = F.aggregate(
        F.filter(each, lambda m: m["match"].isNotNull()), F.struct(F.lit(0).alias("at"), none.alias("found")),
        lambda acc, m: F.struct(stop(acc, m).alias("at"), F.when(F.length(m["value"]) < shortest, acc["found"]).otherwise(
            F.concat(acc["found"], F.array(F.struct(start(acc, m).alias("start"), stop(acc, m).alias("stop"), m["match"].alias("value"))))
        ).alias("found")))["found"]
    return F.when(text.rlike(pattern), found).otherwise(none)


def _candidates(text: Column) -> Column:
    """Long runs of key characters.  A run that fits no single encoding gives its long parts between
    ``+`` and ``/``, and those between ``-`` and ``_``; the two may overlap."""
    def parts(run: Column) -> Column:
        cut = F.concat(spans(run["value"], _URL_SAFE, 0, 20),
                       F.filter(spans(run["value"], _STANDARD, 0, 20), lambda m: m["value"].rlike("[+/]")))
        return F.transform(cut, lambda m: F.struct(
            (run["start"] + m["start"]).alias("start"), (run["start"] + m["stop"]).alias("stop"), m["value"].alias("value")))

    mixed = lambda run: run["value"].rlike("[+/]") & run["value"].rlike("[_-]")
    return F.flatten(F.transform(spans(text, _KEY_CHARACTERS, 0, 20), lambda run: F.when(mixed(run), parts(run)).otherwise(F.array(run))))


def _merged(found: Column) -> Column:
    """Spans ``start, kind, stop`` of one kind in order, those that overlap as one."""
    none = F.array().cast("array<struct<start:int,kind:int,stop:int>>")
    last = lambda acc: F.get(acc, F.size(acc) - 1)
    longer = lambda acc, m: F.struct(last(acc)["start"].alias("start"), m["kind"].alias("kind"), F.greatest(last(acc)["stop"], m["stop"]).alias("stop"))
    return F.aggregate(F.array_sort(found), none, lambda acc, m: F.when(
        last(acc)["stop"] > m["start"], F.concat(F.slice(acc, F.lit(1), F.size(acc) - 1), F.array(longer(acc, m)))
    ).otherwise(F.concat(acc, F.array(m))))


def randomness_p_value(value: Column) -> Column:
    """P-value of ``value`` being a uniformly random string of its encoding; null if it uses none."""
    mixed = (value.rlike("[0-9]") & value.rlike("[A-Za-z]")) | (value.rlike("[a-z]") & value.rlike("[A-Z]"))
    result = F.lit(None).cast("double")
    for pattern, alphabet in reversed(_ENCODINGS):
        result = F.when(value.rlike(pattern), _battery(value, alphabet)).otherwise(result)
    return F.when(mixed, result)


def _battery(value: Column, alphabet: str) -> Column:
    size = len(alphabet)
    n = F.length(value).cast("double")
    places = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.instr(F.lit(alphabet), c) - 1)
    counts = F.transform(F.array(*map(F.lit, alphabet)), lambda c: F.length(value) - F.length(F.replace(value, c, F.lit(""))))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    chi = total(F.transform(counts, lambda c: c.cast("double") * c)) * size / n - n
    free = size - 1
    frequency = (F.cbrt(chi / free) - (1 - 2 / (9 * free))) / (2 / (9 * free)) ** 0.5  # Wilson and Hilferty
    pairs = F.arrays_zip(F.slice(places, F.lit(1), F.length(value) - 1).alias("a"), F.slice(places, F.lit(2), F.length(value) - 1).alias("b"))
    half = size // 2
    changes = total(F.transform(pairs, lambda p: ((p["a"] < half) != (p["b"] < half)).cast("double")))
    runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    mean, variance = (size - 1) / 2, (size * size - 1) / 12
    serial = total(F.transform(pairs, lambda p: (p["a"] - mean) * (p["b"] - mean))) / (variance * F.sqrt(n - 1))
    least = F.least(normal_upper_tail(F.greatest(frequency, F.lit(0.0))), normal_two_sided_tail(runs), normal_two_sided_tail(serial))
    return F.least(F.lit(1.0), 3 * least)


def _band(value: Column) -> Column:
    return F.floor(2 * F.log2(F.length(value))).cast("int")


def dismissal_steps(tested: DataFrame, rate: float) -> dict[int, int]:
    """Benjamini-Hochberg per length band over rows of ``band, step``: the first step (the larger,
    the smaller the p-value) whose strings are dismissed.  Bands that dismiss none are missing."""
    counts = tested.groupBy("band", "step").agg(F.count("*").alias("n"))  # a bounded number of rows
    band = Window.partitionBy("band")
    ranked = counts.select("band", "step", F.sum("n").over(band).alias("all"),
                           F.sum("n").over(band.orderBy(F.desc("step"))).alias("smaller"))
    passed = ranked.where(F.exp(-F.col("step") / _STEPS) <= rate * F.col("smaller") / F.col("all"))
    return {r["band"]: r["step"] for r in passed.groupBy("band").agg(F.min("step").alias("step")).collect()}


def find_secrets(docs: DataFrame, dismissal_rate: float = 0.05, job: str = "secret-spans", whole_rows: bool = False) -> DataFrame:
    """Secrets of every row of ``doc_id, text``: ``doc_id, secrets``, an array of ``start, kind, stop``
    ordered by start and then by kind (a number: the shapes in their order, then ``random``).

    A null text counts as empty.  A random string that touches a span of a known shape is not
    reported again.  The spans are stored once in the shared folder, as the dismissal rule needs the
    p-values of all documents; rows are treated one by one, so repeated rows give repeated results.
    With ``whole_rows`` each result also has all columns of its row, as the struct ``row``.
    """
    text = F.coalesce("text", F.lit(""))
    of_kind = lambda k: lambda m: F.struct(m["start"], F.lit(k).alias("kind"), m["stop"])
    shaped = [F.transform(spans(text, *rule), of_kind(k)) for k, rule in enumerate(SHAPES.values())]
    tested = F.transform(_candidates(text), lambda m: F.struct(
        m["start"], m["stop"], _band(m["value"]).alias("band"), randomness_p_value(m["value"]).alias("p")))
    row = ["row"] if whole_rows else []
    rows = docs.select("doc_id", *(F.struct(*docs.columns).alias(name) for name in row), F.concat(*shaped).alias("known"), tested.alias("tested"))
    free = lambda m, known: ~F.exists(known, lambda k: (k["start"] < m["stop"]) & (m["start"] < k["stop"]))
    step = lambda p: F.floor(F.least(F.lit(float(_LAST_STEP)), -_STEPS * F.ln(F.greatest(p, F.lit(1e-300))))).cast("int")
    rows = rows.select("doc_id", *row, "known", F.transform(
        F.filter("tested", lambda m: m["p"].isNotNull() & free(m, F.col("known"))),
        lambda m: F.struct(m["start"], m["stop"], m["band"], step(m["p"]).alias("step"))).alias("tested"))
    rows = stored(rows, job)
    dismissed = dismissal_steps(rows.select(F.explode("tested").alias("m")).select("m.band", "m.step"), dismissal_rate)
    first = F.create_map(*(F.lit(x) for pair in dismissed.items() for x in pair)) if dismissed else None
    passes = lambda m: m["step"] < F.coalesce(first[m["band"]], F.lit(_LAST_STEP + 1)) if first is not None else F.lit(True)
    random = F.transform(F.filter("tested", passes), lambda m: F.struct(m["start"], F.lit(len(SHAPES)).alias("kind"), m["stop"]))
    return rows.select("doc_id", *row, F.array_sort(F.concat("known", _merged(random))).alias("secrets"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` of ``docs`` (``doc_id, text``) by ``mask``; secrets that
    overlap get one mask.  Texts without secrets, and all other columns, stay as they are."""
    found = find_secrets(docs, whole_rows=True)
    text = F.col("row")["text"]
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    skip = lambda acc, m: F.struct(F.greatest(acc["at"], m["stop"]).alias("at"), acc["text"])
    cut = lambda acc, m: F.struct(m["stop"].alias("at"), F.concat(
        acc["text"], F.substring(text, acc["at"] + 1, m["start"] - acc["at"]), F.lit(mask)).alias("text"))
    masked = F.aggregate("secrets", begin, lambda acc, m: F.when(m["start"] < acc["at"], skip(acc, m)).otherwise(cut(acc, m)),
                         lambda acc: F.concat(acc["text"], F.substring(text, acc["at"] + 1, F.length(text))))
    masked = F.when(F.size("secrets") == 0, text).otherwise(masked)
    return found.select(*(masked.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def _listed(secrets: Column) -> Column:
    names = F.array(*map(F.lit, [*SHAPES, RANDOM]))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: ``doc_id``, counts ``n_assign, n_access, n_hex, n_random``,
    ``base_sha256`` of the spans of known shapes, and all ``spans`` as ``kind:start:end``."""
    found = find_secrets(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
    of = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] < len(SHAPES))
    return found.select("doc_id", *(of(k).alias(f"n_{name}") for k, name in enumerate([*SHAPES, RANDOM])),
                        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
