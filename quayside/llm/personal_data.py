"""Find personal data in texts: strict forms by rule, further spans by a boosted-tree ranker.

Four strict forms (mail and IP addresses, card and phone numbers) are always
reported. Generous patterns propose further, overlapping candidates: anything with
an at sign or several digits. Gradient-boosted trees learn from the strict forms how personal
data looks and where it stands, from format and context features that leave out the
rules themselves. So a mistyped card number or a phone number without its country
code is still found. The score needed is set on held-out candidates.

All work is done by SQL functions and Spark's own tree learner.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.session import stored
from quayside.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# Possessive runs and the look-behind keep the meaning of the plain patterns but try each run of characters once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSALS = {
    "number": r"[+(]?[0-9](?:[\x20().:/-]{0,2}[0-9]){5,}+",
    "address": r"[^\x20\x09-\x0D@]++@[^\x20\x09-\x0D@]++",
    "account": r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,}+",
}
TRAINING_ROWS = 20_000      # candidates that the trees learn from, at most
MIN_PRECISION = 0.9
CONTEXT = 24
BLOCK = 256                 # spans, or characters of a text, that are searched one by one
SEED = 7

FEATURES = {
    "length": "length(value)",
    "digits": "length(regexp_replace(value, '[^0-9]', ''))",
    "letters": "length(regexp_replace(value, '[^A-Za-z]', ''))",
    "groups": "regexp_count(value, '[0-9]+')",
    "spaces": "regexp_count(value, ' ')",
    "dots": "regexp_count(value, '[.]')",
    "dashes": "regexp_count(value, '-')",
    "other_marks": "regexp_count(value, '[():/]')",
    "plus": "int(startswith(value, '+'))",
    "at": "int(contains(value, '@'))",
    "after_space": r"int(before = '' OR before RLIKE '[\\s\"(:;,]$')",
    "before_space": r"int(after = '' OR after RLIKE '^[\\s\").,;:!?]')",
    "after_word": r"int(before RLIKE '\\p{L}[.,:;]? ?$')",
    "contact_word": "int(before RLIKE '(?i)(tel|phone|call|fax|mail|contact|card|iban|account)')",
    "count_word": "int(before RLIKE '(?i)(version|no|nr|page|isbn|order|date|id)[.:]? ?$')",
}


def spans_of(text: str, found: str, pattern: str) -> Column:
    """Positions of the matches ``found`` of a pattern: the lengths between and within them, added up.

    Matches are added block by block, so that a long list is not copied for each of them.
    """
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    none = "cast(array() AS array<struct<start:int,end:int,value:string>>)"
    return F.expr(f"""
        CASE WHEN size({found}) > 0 THEN transform(
            array(zip_with(slice(split({text}, '{quoted}', -1), 1, size({found})), {found},
                           (gap, value) -> struct(length(gap) AS gap, length(value) AS size, value AS value))),
            matches -> aggregate(
                transform(sequence(1, size(matches), {BLOCK}), k -> slice(matches, k, {BLOCK})),
                struct(0 AS at, {none} AS spans),
                (before, block) -> aggregate(
                    block, struct(before.at AS at, {none} AS spans),
                    (so_far, m) -> struct(
                        so_far.at + m.gap + m.size AS at,
                        array_append(so_far.spans, struct(so_far.at + m.gap AS start, so_far.at + m.gap + m.size AS end,
                                                          m.value AS value)) AS spans),
                    done -> struct(done.at AS at, concat(before.spans, done.spans) AS spans)),
                done -> done.spans))[0]
        ELSE {none} END""")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check sum of card numbers: every second digit from the right is doubled."""
    from_right = F.split(F.reverse(digits), "")
    doubled = F.transform(F.slice(from_right, 1, F.length(digits)), lambda d, i: F.when(i % 2 == 0, d.cast("int"))
                          .otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """The rules that a match of a strict pattern has to pass."""
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"\A{part}(?:\.{part}){{3}}\z")
    size = F.length(_digits(value))
    if kind == "card":
        return size.between(13, 19) & passes_luhn(_digits(value))
    return size.between(9, 15) if kind == "phone" else F.lit(True)


def _valid_spans(kind: str) -> Column:
    return F.filter(kind, lambda s: is_valid(kind, s["value"]))


def _text_between(pieces: Column, start: Column, end: Column) -> Column:
    """Up to BLOCK characters of a text that is given in pieces of BLOCK characters each."""
    piece = ((start - start % BLOCK) / BLOCK).cast("int")
    return F.substring(F.concat(*[F.coalesce(F.get(pieces, piece + k), F.lit("")) for k in (0, 1)]),
                       start % BLOCK + 1, end - start)


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _find(docs: DataFrame) -> DataFrame:
    """Strict spans by kind, and the proposed candidates with context and a flag if they overlap a strict span."""
    every = PATTERNS | PROPOSALS
    # one projection after the other, so that no pattern is searched twice
    found = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"),
                        *[F.regexp_extract_all("text", F.lit(p), 0).alias(f"f_{k}") for k, p in every.items()])
    placed = found.select("doc_id", "text", "text_key", *[spans_of("text", f"f_{k}", p).alias(k) for k, p in every.items()])
    strict = placed.select("doc_id", "text_key", *[_valid_spans(k).alias(k) for k in KINDS],
                           F.array_sort(F.concat(*PROPOSALS)).alias("proposed"),
                           F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), 0).alias("pieces"))
    # strict spans in blocks by place: a candidate is compared with the blocks, then with the spans of those that it meets
    known = strict.withColumn("known", F.array_sort(F.concat(*KINDS))).withColumn("blocks", F.expr(f"""
        CASE WHEN size(known) > 0 THEN transform(
            transform(sequence(1, size(known), {BLOCK}), k -> slice(known, k, {BLOCK})),
            b -> struct(b[0].start AS start, array_max(transform(b, s -> s.end)) AS end, b AS spans)) END"""))
    # one struct holds what every candidate needs, as a column named inside a lambda may be worked out once for each
    held = F.array(F.struct("proposed", "pieces", "blocks"))
    candidates = F.transform(held, lambda h: F.transform(
        F.filter(h["proposed"], lambda c, i: ~c.eqNullSafe(F.get(h["proposed"], i - 1))),
        lambda c: F.struct(
            c["start"], c["end"], c["value"],
            _text_between(h["pieces"], F.greatest(c["start"] - CONTEXT, F.lit(0)), c["start"]).alias("before"),
            _text_between(h["pieces"], c["end"], c["end"] + CONTEXT).alias("after"),
            F.coalesce(F.exists(h["blocks"], lambda b: _overlap(b, c) & F.exists(b["spans"], lambda s: _overlap(s, c))),
                       F.lit(False)).alias("strict"))))[0]
    return known.select("doc_id", "text_key", *[F.transform(k, lambda s: s.dropFields("value")).alias(k) for k in KINDS],
                        candidates.alias("candidates"))


def _with_features(candidates: DataFrame) -> DataFrame:
    rows = candidates.withColumns({f"x_{name}": F.expr(f"double({rule})") for name, rule in FEATURES.items()})
    return VectorAssembler(inputCols=[f"x_{name}" for name in FEATURES], outputCol="features").transform(rows)


def learn_scorer(candidates: DataFrame):
    """A tree model and the lowest score to report, or none if the candidates are all of one sort.

    Trees are fitted to at most TRAINING_ROWS distinct candidates, picked by hash, and the score is set on all
    others: the lowest one above which MIN_PRECISION of them are strict forms.
    """
    distinct = stored(candidates.groupBy("value", "before", "after").agg(F.max("strict").cast("double").alias("label"))
                      .withColumn("place", F.xxhash64(F.lit(SEED), "value", "before", "after")), "personal-data-distinct")
    may_train = F.xxhash64(F.lit(SEED + 1), "value") % 2 != 0
    picked = stored(_with_features(distinct.where(may_train).orderBy("place").limit(TRAINING_ROWS))
                    .select("features", "label", "place"), "personal-data-training")
    fitted = picked.agg(F.count_distinct("label").alias("labels"), F.max("place").alias("last")).first()
    if fitted.labels < 2:
        return None
    held_out = distinct.where(~may_train | (F.col("place") > fitted.last))
    if held_out.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    model = GBTClassifier(maxIter=12, maxDepth=4, seed=SEED, subsamplingRate=1.0).fit(picked)
    score = F.round(vector_to_array("probability")[1], 2)
    steps = (model.transform(_with_features(held_out)).groupBy(score.alias("score"))
             .agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy(F.desc("score")).collect())
    good = total = 0
    lowest = None
    for row in steps:       # at most 101 scores
        good, total = good + row.good, total + row.n
        if good >= MIN_PRECISION * total:
            lowest = row.score
    return None if lowest is None else (model, lowest)


def personal_spans(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``(doc_id, email, ip, card, phone, learnt)`` for every row: arrays of ``(start, end)`` in code points.

    ``learnt`` holds the candidates that the trees select and that overlap no strict form;
    it is empty where there is nothing to learn from. A null text is empty. Repeated rows
    get equal results, each on its own row.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = stored(_find(texts), "personal-data")
    candidates = found.select("doc_id", "text_key", F.explode("candidates").alias("c")).select("doc_id", "text_key", "c.*")
    scorer = learn_scorer(candidates)
    none = F.expr("cast(array() AS array<struct<start:int,end:int>>)")
    if scorer is None:
        return found.select("doc_id", *KINDS, none.alias("learnt"))
    model, lowest = scorer
    selected = (model.transform(_with_features(candidates.where("NOT strict")))
                .where(F.round(vector_to_array("probability")[1], 2) >= lowest)
                .groupBy(F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_text"))
                .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("learnt")))
    return (found.join(selected, found["doc_id"].eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_text")), "left")
            .select("doc_id", *KINDS, F.coalesce("learnt", none).alias("learnt")))


def _named(kind: str) -> Column:
    return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def _listed(kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of all spans, by kind and start, joined by commas."""
    return F.array_join(F.concat(*map(_named, kinds)), ",")


def personal_data_query(spark, tables_dir):
    """Personal data in every document, as counts, a digest and positions."""
    spans = personal_spans(read_table(spark, tables_dir, "documents"))
    return spans.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(_listed(KINDS), 256).alias("base_sha256"), _listed((*KINDS, "learnt")).alias("spans"))
