"""Finding personal data: high-recall candidates, judged by gradient-boosted trees.

Four patterns with a check of their own (the base) give certain spans: e-mail
addresses, IP addresses, card numbers and phone numbers.  Looser patterns propose
further candidates, which may overlap: obfuscated addresses, phone numbers without
a country code, and what the base patterns match but their checks refuse.

The trees learn how the format and the surroundings of personal data look: from the
base's own matches, confirmed or refused, and from loose candidates whose text says
what they are, as in "call 555-..." or "order 555-...".  A candidate becomes a span if
its probability reaches the threshold at which held-out candidates of its pattern keep
the wanted precision, and if it does not overlap a base span.  Loose patterns of which
the corpus does not show both outcomes add nothing.  Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trapline.llm.tables import read
from trapline.session import stored

KINDS = ("email", "ip", "card", "phone")
#: The base patterns.  Runs are possessive and begin at their first character, which finds the
#: same matches without trying every character of a long run.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser patterns and the kind that they propose.
LOOSE = {
    "email": r"[A-Za-z0-9._%+-]{1,64}\x20?(?:\(at\)|\[at\])\x20?[A-Za-z0-9-]{1,63}\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z]{2,24}",
    "phone": r"(?<![0-9])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
#: Needed in a text for a pattern to match at all.
NEEDED = {"email": "@", "phone": "+"}
#: Words right before a loose candidate which say that it is what its pattern looks for, or something else.
SAID = {
    "email": ("e-?mail|mail|contact|write|address", "we|you|they|will|then|please|just|not"),
    "phone": ("phone|call|tel|fax|mobile|contact", "order|invoice|serial|ticket|part|version|reference|item|code"),
}
AROUND = 16
PRECISION = 0.95
#: Steps of probability between which a threshold can lie.
STEPS = 1000
FEATURES = ("kind", "base", "length", "digits", "letters", "capitals", "marks", "distinct", "opens", "spaced_before", "spaced_after", "word_before", "digit_near")


def _matches(kind: str, pattern: str, base: bool) -> Column:
    """``kind, base, i, gap, value, before, after`` for each match, or null.

    The text is split at the matches; ``gap`` is the length of what lies between
    a match and the one before it, which gives its place.
    """
    values = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    between = F.arrays_zip(values.alias("value"), F.split("text", pattern, -1).alias("gap"), F.slice(F.split("text", pattern, -1), 2, F.size(values)).alias("next"))
    found = F.transform(
        F.slice(between, 1, F.size(values)),
        lambda m, i: F.struct(
            F.lit(kind).alias("kind"), F.lit(base).alias("base"), i.alias("i"), F.length(m["gap"]).cast("long").alias("gap"),
            m["value"].alias("value"), F.right(m["gap"], F.lit(AROUND)).alias("before"), F.left(m["next"], F.lit(AROUND)).alias("after"),
        ),
    )
    possible = F.contains("text", F.lit(NEEDED[kind])) if base and kind in NEEDED else F.lit(True)
    return F.when(possible & F.col("text").rlike(pattern), found)


def _passes(kind: Column, value: Column) -> Column:
    """Whether the check of its kind confirms a match of a base pattern."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", value.rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(kind == "card", F.length(digits).between(12, 19) & F.call_function("luhn_check", digits))
        .otherwise(F.length(digits).between(9, 15))
    )


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, kind, base, start, end, value, before, after, passes`` for all matches of all patterns."""
    patterns = [(k, p, True) for k, p in BASE.items()] + [(k, p, False) for k, p in LOOSE.items()]
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.inline(F.flatten(F.array_compact(F.array(*[_matches(*p) for p in patterns])))))
    earlier = Window.partitionBy("doc_id", "text_hash", "kind", "base").orderBy("i")
    size = F.length("value")
    end = F.sum(F.col("gap") + size).over(earlier)
    rows = rows.distinct().withColumn("end", end).withColumn("start", F.col("end") - size)
    return rows.withColumn("passes", F.col("base") & _passes(F.col("kind"), F.col("value"))).drop("i", "gap")


def _with_features(found: DataFrame) -> DataFrame:
    value, size = F.col("value"), F.length("value")
    share = lambda chars: F.length(F.regexp_replace(value, f"[^{chars}]", "")) / size
    features = {
        "kind": F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")),
        "base": F.col("base").cast("int"),
        "length": size,
        "digits": share("0-9"),
        "letters": share("A-Za-z"),
        "capitals": share("A-Z"),
        "marks": F.length(F.regexp_replace(value, "[0-9A-Za-z]", "")),
        "distinct": F.size(F.array_distinct(F.split(value, ""))),
        "opens": value.rlike(r"^[(+]").cast("int"),
        "spaced_before": F.col("before").rlike(r"(^|\s)$").cast("int"),
        "spaced_after": F.coalesce(F.col("after"), F.lit("")).rlike(r"^([\s.,;:!?]|$)").cast("int"),
        "word_before": F.length(F.regexp_extract("before", r"(\p{L}*)[^\p{L}]*$", 1)),
        "digit_near": F.concat_ws(" ", "before", "after").rlike("[0-9]").cast("int"),
    }
    rows = found.select("*", *[c.cast("double").alias(f"f_{n}") for n, c in features.items()])
    return VectorAssembler(inputCols=[f"f_{n}" for n in FEATURES], outputCol="features", handleInvalid="keep").transform(rows)


def _chance(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("chance", vector_to_array("probability")[1])


def _label(kind: Column, before: Column) -> Column:
    """Whether the base check passes, or what the word before a loose candidate says; null if nothing."""
    says = lambda words: before.rlike(rf"(?i)(?<!\p{{L}})(?:{words})[^\p{{L}}]*$")
    loose = F.coalesce(*[F.when(kind == k, F.when(says(yes), True).when(says(no), False)) for k, (yes, no) in SAID.items()])
    return F.when(F.col("base"), F.col("passes")).otherwise(loose)


def labelled(found: DataFrame) -> DataFrame:
    """``kind, base, features, label, held`` for every candidate whose label is known; a quarter is held out."""
    known = found.withColumn("label", _label(F.col("kind"), F.col("before")).cast("double")).filter("label is not null")
    held = F.xxhash64("value", "doc_id", "start") % 4 == 0
    return _with_features(known).select("kind", "base", "features", "label", held.alias("held"))


def train(found: DataFrame) -> tuple[GBTClassificationModel, list[tuple[str, bool, float]]] | None:
    """The trees and the thresholds as ``kind, base, probability``, from all labelled candidates.

    None if all labels agree, as then there is nothing to tell apart.
    """
    known = stored(labelled(found), "labelled_candidates")
    fitted = known.filter(~F.col("held"))
    if fitted.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=1).fit(fitted)
    # Counted by steps of probability first, so the windows see few rows however many candidates there are.
    pattern = ["kind", "base"]
    steps = _chance(model, known.filter("held")).groupBy(*pattern, F.floor(F.col("chance") * STEPS).alias("step")).agg(
        F.min("chance").alias("chance"), F.sum("label").alias("right"), F.count(F.lit(1)).alias("n")
    )
    # From each probability down to it, the precision of all held-out candidates at or above it.
    above, every = Window.partitionBy(pattern).orderBy(F.col("step").desc()), Window.partitionBy(pattern)
    right = F.sum("right").over(every)
    both = F.col("base") | ((right > 0) & (right < F.sum("n").over(every)))
    cuts = steps.select(*pattern, "chance", (F.sum("right").over(above) / F.sum("n").over(above)).alias("precision"), both.alias("both"))
    cuts = cuts.filter(F.col("both") & (F.col("precision") >= PRECISION)).groupBy(pattern).agg(F.min("chance").alias("cut"))
    return model, [(r.kind, r.base, r.cut) for r in cuts.collect()]


def _accepted(found: DataFrame) -> DataFrame:
    """The candidates beyond the base that the trees accept, without those that overlap a base span."""
    trained = train(found)
    if trained is None or not trained[1]:
        return found.limit(0)
    model, cuts = trained
    cut = F.coalesce(*[F.when((F.col("kind") == k) & (F.col("base") == b), F.lit(c)) for k, b, c in cuts])
    likely = _chance(model, _with_features(found.filter(~F.col("passes")))).filter(F.col("chance") >= cut).select(found.columns)
    sure = found.filter("passes").select("doc_id", "text_hash", F.col("start").alias("s"), F.col("end").alias("e"))
    same = (likely["doc_id"] == sure["doc_id"]) & (likely["text_hash"] == sure["text_hash"])
    return likely.join(sure, same & (F.col("start") < F.col("e")) & (F.col("s") < F.col("end")), "left_anti")


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` for every row of ``docs`` (``doc_id, text``).

    The counts and the digest are those of the base spans; ``spans`` lists all as
    ``kind:start:end`` in code points.  Null texts count as empty; rows without an
    id have no spans.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = stored(candidates(docs.filter(F.col("doc_id").isNotNull())), "personal_candidates")
    spans = found.filter("passes").unionByName(_accepted(found))
    place = F.struct("start", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("k"), "end", "kind")
    text = lambda spans: F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.count_if(F.col("passes") & (F.col("kind") == k)).alias(f"n_{k}") for k in KINDS]
    per_doc = spans.groupBy("doc_id", "text_hash").agg(
        *counts, text(F.collect_set(F.when(F.col("passes"), place))).alias("base"), text(F.collect_set(place)).alias("spans")
    )
    every = docs.select("doc_id", F.xxhash64("text").alias("text_hash")).join(per_doc, ["doc_id", "text_hash"], "left")
    return every.select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"),
    )


def document_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every stored document."""
    return personal_data(read(spark, tables_dir, "documents"))
