"""Personal data in texts: well-formed identifiers, and more found from the words around them.

E-mail addresses, IP addresses, payment cards and phone numbers are recognised by their form.
They are the seeds of a bootstrap: the one to three words before a value, and the two after it, are
its lexical patterns (``call me on ...``, ``phone: ...``), and patterns and the values they surround
form a graph. Belief flows over it in rounds, from known values to their patterns and from trusted
patterns to other values. Values in a trusted pattern are personal data too, such as a phone number
without its country code, which no form rule would dare to take.

The recognisers start only where a match can start and never give back what they consumed, and
places are added up in blocks, so the time for a text is in proportion to its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.joins import checked_broadcast
from orderflow.session import written

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
# A pattern is trusted from this share of believed values on, among at least MIN_VALUES.
TRUSTED = 0.8
MIN_VALUES = 5

_FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What a text must contain for the recogniser to be tried at all.
_HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# What may be an identifier: groups of at least five digits in all, or a word around an @.
_VALUE = (r"(?<![\p{L}\p{N}@._-])(?:\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){4,}+[\p{L}\p{N}_]*+"
          r"|[^\s@\"'(),;:=#]{1,80}+@[^\s@\"'(),;]++)")
_NEAR_CHARS = 80
_WORD, _GAP = r"[\p{L}_-]++", r"[^\p{L}\p{N}]{1,4}+"
_BEFORE = [rf"(?:^|[^\p{{L}}_-])((?:{_WORD}{_GAP}){{{n}}})$" for n in (1, 2, 3)]
_AFTER = rf"^({_GAP}{_WORD}{_GAP}{_WORD})"
_SPANS = "array<struct<start:bigint,end:bigint,value:string,before:string,after:string>>"
# Matches whose places are added up together.
_BLOCK = 256


def _places(text: F.Column, form: str) -> F.Column:
    """start, end (in code points, end exclusive), value and the text around of each match, left to right."""
    def block_size(pieces: F.Column) -> F.Column:
        return F.aggregate(pieces, F.lit(0).cast("bigint"), lambda n, p: n + F.length(p["gap"]) + F.coalesce(F.length(p["m"]), F.lit(0)))

    def spans(pieces: F.Column, at: F.Column) -> F.Column:
        def step(done: F.Column, piece: F.Column) -> F.Column:
            start = done["at"] + F.length(piece["gap"])
            end = start + F.length(piece["m"])
            found = F.struct(start.alias("start"), end.alias("end"), piece["m"].alias("value"),
                             F.right(piece["gap"], F.lit(_NEAR_CHARS)).alias("before"),
                             F.left(piece["next"], F.lit(_NEAR_CHARS)).alias("after"))
            return F.when(piece["m"].isNull(), done).otherwise(
                F.struct(end.alias("at"), F.concat(done["found"], F.array(found)).alias("found")))
        return F.aggregate(pieces, F.struct(at.alias("at"), F.array().cast(_SPANS).alias("found")), step)["found"]

    def in_blocks(pieces: F.Column) -> F.Column:
        firsts = F.sequence(F.lit(1), F.size(pieces), F.lit(_BLOCK))
        return F.transform(firsts, lambda i: F.slice(pieces, i, F.lit(_BLOCK)))

    def placed(blocks: F.Column) -> F.Column:
        starts = F.aggregate(F.transform(blocks, block_size), F.array(F.lit(0).cast("bigint")),
                             lambda all_, n: F.concat(all_, F.array(F.element_at(all_, -1) + n)))
        return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), spans))

    def pieces(gaps: F.Column) -> F.Column:
        return F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("m"),
                            F.slice(gaps, F.lit(2), F.size(gaps)).alias("next"))

    # Each step names its input by a one-element array, so that no step is worked out again for every match.
    made = F.array(F.split(text, form, -1))
    for step in (pieces, in_blocks, placed):
        made = F.transform(made, step)
    return made[0]


def _passes_luhn(digits: F.Column) -> F.Column:
    def value(i: F.Column) -> F.Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when(i % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), value), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: F.Column) -> F.Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _only_valid(kind: str) -> F.Column:
    return F.filter(kind, lambda m: _valid(kind, m["value"]))


def _spans(kind: str) -> F.Column:
    return F.transform(kind, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def with_identifiers(texts: DataFrame) -> DataFrame:
    """``texts`` with one column per kind: the identifiers of that form in ``text``."""
    for kind in KINDS:
        likely = F.contains("text", F.lit(_HINTS[kind])) & F.col("text").rlike(_FORMS[kind])
        texts = texts.withColumn(kind, F.when(likely, _places(F.col("text"), _FORMS[kind]))
                                 .otherwise(F.array().cast(_SPANS)))
    return texts.withColumns({kind: _only_valid(kind) for kind in KINDS})


def values_in_context(rows: DataFrame) -> DataFrame:
    """(row, pattern, value, start, end, kind): each value once per pattern it stands in.

    Values are the known identifiers, with their kind, and what else looks like one and overlaps none.
    """
    listed = [F.transform(kind, lambda m: F.struct(F.lit(kind if kind in KINDS else None).cast("string").alias("kind"), m.alias("m")))
              for kind in (*KINDS, "likely")]
    found = rows.select("row", F.explode(F.concat(*listed)).alias("f")).select("row", "f.kind", "f.m.*")
    # The end of the known identifiers up to a value, and the start of the next one.
    known = F.col("kind").isNotNull()
    so_far = Window.partitionBy("row").orderBy("start", F.col("kind").isNull())
    to_come = Window.partitionBy("row").orderBy(F.desc("start"), F.col("kind").isNull())
    free = (F.coalesce(F.max(F.when(known, F.col("end"))).over(so_far) <= F.col("start"), F.lit(True))
            & F.coalesce(F.min(F.when(known, F.col("start"))).over(to_come) >= F.col("end"), F.lit(True)))
    found = found.withColumn("free", free).where(known | F.col("free"))
    words = lambda side, form: F.trim(F.regexp_replace(F.regexp_extract(F.lower(side), form, 1), r"\s+", " "))
    after = words("after", _AFTER)
    patterns = F.array(*(words("before", form) for form in _BEFORE), F.when(after != "", F.concat(F.lit("*"), after)).otherwise(""))
    return found.select("row", F.explode(F.array_distinct(F.filter(patterns, lambda p: p != ""))).alias("pattern"),
                        "value", "start", "end", "kind")


def trusted_patterns(mentions: DataFrame) -> DataFrame:
    """(pattern, kind, trust): patterns whose distinct values are mostly believed to be of that kind."""
    pairs = written(mentions.groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "pattern-values")
    belief = pairs.where("kind IS NOT NULL").select("value", "kind").distinct().withColumn("belief", F.lit(1.0))
    sizes = pairs.groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_VALUES)
    for _ in range(ROUNDS):
        patterns = (pairs.select("pattern", "value").join(belief, "value").groupBy("pattern", "kind")
                  .agg(F.sum("belief").alias("believed")).join(sizes, "pattern")
                  .select("pattern", "kind", (F.col("believed") / F.col("n")).alias("trust")))
        patterns = written(patterns, "patterns")
        passed_on = (pairs.where("kind IS NULL").select("pattern", "value").join(patterns.where(F.col("trust") >= TRUSTED), "pattern")
                     .groupBy("value", "kind").agg(F.max("trust").alias("belief")))
        seeds = pairs.where("kind IS NOT NULL").select("value", "kind").distinct().withColumn("belief", F.lit(1.0))
        belief = seeds.unionByName(passed_on).groupBy("value", "kind").agg(F.max("belief").alias("belief"))
    best = patterns.groupBy("pattern").agg(F.max(F.struct("trust", "kind")).alias("b"))
    return best.where(F.col("b.trust") >= TRUSTED).select("pattern", "b.kind", "b.trust")


def _listed(spans: F.Column) -> F.Column:
    """Spans of all kinds as ``kind:start:end``, comma-joined, by kind and then start."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("k"), s["start"].alias("start"),
        s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, counts and digest of well-formed identifiers, and all spans.

    ``docs`` needs doc_id and text; a NULL text counts as empty. n_email, n_ip, n_card and
    n_phone count the identifiers recognised by form, base_sha256 is the digest of their list,
    and ``spans`` also lists those found by their context, which never overlap them. Positions
    are code points, the end exclusive. Rows that repeat stay as rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    likely = F.when(F.col("text").rlike(_VALUE), _places(F.col("text"), _VALUE))
    rows = written(with_identifiers(texts).withColumn("likely", likely).drop("text"), "identifiers")
    mentions = written(values_in_context(rows), "mentions")
    patterns = checked_broadcast(written(trusted_patterns(mentions), "trusted"))
    more = (mentions.where("kind IS NULL").drop("kind").join(patterns, "pattern").groupBy("row", "start", "end")
            .agg(F.max(F.struct("trust", "kind"))["kind"].alias("kind"))
            .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("more")))
    base = F.concat(*map(_spans, KINDS))
    every = F.concat("base", F.coalesce("more", F.array().cast("array<struct<kind:string,start:long,end:long>>")))
    return (rows.withColumn("base", base).join(more, "row", "left")
            .select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS),
                    F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(every).alias("spans")))
