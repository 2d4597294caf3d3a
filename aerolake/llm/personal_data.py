"""Personal data and credentials in texts: fixed rules, and boosted trees over further candidate spans.

The rules find emails, addresses of machines, payment cards and international
phone numbers.  Loose patterns then propose more spans, which may overlap;
gradient-boosted trees score them by format and context, and a threshold for
each kind, calibrated on held-out rows, selects spans.  Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.session import staged, work_root

# Each pattern may start only where the one before ended or where no longer match could have begun,
# and never gives characters back, so a long run of such characters is read once.
RULES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATES = {
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){11,18}+(?![0-9])",
    "phone": r"(?<![0-9(+])\(?[0-9]{2,4}[)\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "secret": r"(?<![A-Za-z0-9_/+=-])(?=[0-9_/+=-]*+[A-Za-z])[A-Za-z0-9_/+=-]{12,}+",
}
KINDS = [*RULES, "secret"]

BEFORE, AFTER = 24, 8

# Numbers in the usual formats of cards and of phones within a country, wherever a group of digits starts: each match
# takes one digit and looks ahead for the number and what follows it, so digits around a number cannot hide it.
FORMATS = {
    "card": r"[0-9]{12,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3}|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{4,5}",
    "phone": r"0[0-9]{2,4}[)\x20-]{1,2}[0-9]{3,4}[\x20-][0-9]{3,4}|0[0-9]{1,4}[)\x20/-]{1,2}[0-9]{5,9}|0[0-9](?:[\x20.-][0-9]{2}){4}"
             r"|[0-9]{3}(?:[\x20.-][0-9]{3}){2}|[0-9]{7,11}",
}
AHEAD = {k: rf"(?<![0-9])(?=((?:{p})(?![0-9]))((?s:.{{0,{AFTER}}})))[0-9]" for k, p in FORMATS.items()}

# A secret without any digit is only looked for in texts that give one by name.
NAMED = r"[:=](?<=(?i:passw\w{0,5}|pwd|secret|token|api.?key)[\x22']?\s?[:=])"

# Made-up candidates the trees learn from, and the share of them held out to set thresholds.
TRAINING_ROWS = 9000
HELD_OUT = 0.3
PRECISION = 0.98


@dataclass(frozen=True)
class Search:
    """A pattern of one kind; ``ahead`` patterns take one character and have the match and what follows as groups."""

    kind: str
    pattern: str
    proposed: bool = True
    ahead: bool = False

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.proposed}_{self.ahead}".lower()

    def all(self, group: int) -> Column:
        return F.regexp_extract_all("text", F.lit(self.pattern), F.lit(group))


SEARCHES = [*(Search(k, p, proposed=False) for k, p in RULES.items()), *(Search(k, p) for k, p in CANDIDATES.items()),
            *(Search(k, p, ahead=True) for k, p in AHEAD.items())]


def _spans(number: int, search: Search) -> Column:
    """Matches in order, each with the length of the text since the last one and what stands around it."""
    found, pieces, rest = (F.col(f"{c}_{search.name}") for c in ("found", "pieces", "rest"))
    numbers = F.filter(F.sequence(F.lit(0), F.size(found)), lambda i: i > 0)
    return F.transform(numbers, lambda i: F.struct(
        F.lit(KINDS.index(search.kind)).alias("kind"), F.lit(search.proposed).alias("proposed"), F.lit(number).alias("search"), i.alias("n"),
        F.char_length(pieces[i - 1]).alias("gap"), (F.lit(1) if search.ahead else F.char_length(found[i - 1])).alias("taken"), found[i - 1].alias("match"),
        F.right(pieces[i - 1], F.lit(BEFORE)).alias("before"), (rest[i - 1] if search.ahead else F.left(pieces[i], F.lit(AFTER))).alias("after")))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes(kind: Column, match: Column) -> Column:
    """The rules' checks: parts of an address up to 255, digits of a phone, digits and Luhn sum of a card."""
    digits = _digits(match)
    n = F.length(digits)
    at = F.when(n.between(12, 19), F.sequence(F.lit(1), n))
    back = F.reverse(digits)

    def value(i: Column) -> Column:
        digit = F.substring(back, i, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when(i % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    luhn = F.aggregate(at, F.lit(0), lambda total, i: total + value(i)) % 10 == 0
    parts = F.transform(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
    low = F.forall(parts, lambda p: (F.length(p) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(0)) <= 255))
    return (F.when(kind == KINDS.index("ip"), low).when(kind == KINDS.index("card"), n.between(12, 19) & luhn)
            .when(kind == KINDS.index("phone"), n.between(9, 15)).otherwise(True))


def spans_of(texts: DataFrame) -> DataFrame:
    """All rule matches that pass and all proposed candidates of ``key``, ``text``, with ``start`` and ``end``.

    ``valid`` marks numbers with the digits and sum of a card.  Card candidates
    that are part of a longer row of digits need it.
    """
    may = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+")), "ip": F.col("has_digit"), "card": F.col("has_digit")}
    proposed = {"secret": F.col("has_digit") | F.col("text").rlike(NAMED)}
    texts = texts.select("key", F.monotonically_increasing_id().alias("row"), "text", F.col("text").rlike("[0-9]").alias("has_digit"))
    found = texts.withColumns({
        f"found_{s.name}": F.when(proposed.get(s.kind, F.col("has_digit")) if s.proposed else may[s.kind], s.all(int(s.ahead))) for s in SEARCHES})
    some = {s: F.size(f"found_{s.name}") > 0 for s in SEARCHES}
    cut = found.withColumns({f"pieces_{s.name}": F.when(some[s], F.split("text", s.pattern, -1)) for s in SEARCHES}
                            | {f"rest_{s.name}": F.when(some[s], s.all(2)) for s in SEARCHES if s.ahead})
    each = cut.select("key", "row", F.inline(F.flatten(F.array(*[
        F.coalesce(_spans(i, s), F.array().cast(_SPAN_TYPE)) for i, s in enumerate(SEARCHES)]))))
    order = Window.partitionBy("row", "search").orderBy("n")
    start = F.sum(F.col("gap") + F.col("taken")).over(order) - F.col("taken")
    placed = each.withColumn("start", start.cast("long")).withColumn("end", F.col("start") + F.char_length("match"))
    card = F.col("kind") == KINDS.index("card")
    inside = F.col("before").rlike(r"[0-9][\x20-]?$") | F.col("after").rlike(r"^[\x20-]?[0-9]")
    passed = placed.withColumn("passes", F.when(~F.col("proposed") | card, _passes(F.col("kind"), F.col("match"))).otherwise(False))
    return passed.where(F.col("passes") | (F.col("proposed") & ~(card & inside))).withColumn("valid", card & F.col("passes")).drop(
        "row", "search", "n", "gap", "taken", "passes")


_SPAN_TYPE = "array<struct<kind:int,proposed:boolean,search:int,n:int,gap:int,taken:int,match:string,before:string,after:string>>"


def features(df: DataFrame) -> DataFrame:
    """Format and context of candidates, as numbers; checksums are left out on purpose, as leaked numbers may be mistyped."""
    match, before, after = F.col("match"), F.lower("before"), F.col("after")
    size = F.length(match)
    count = lambda text, what: F.length(text) - F.length(F.regexp_replace(text, what, ""))
    flag = lambda c: c.cast("double")
    made = {
        "f_kind_card": flag(F.col("kind") == KINDS.index("card")), "f_kind_phone": flag(F.col("kind") == KINDS.index("phone")),
        "f_size": size, "f_digits": count(match, "[0-9]"), "f_digit_share": count(match, "[0-9]") / size,
        "f_upper": count(match, "[A-Z]") / size, "f_hex": count(match, "[0-9a-f]") / size, "f_marks": count(match, "[^A-Za-z0-9]"),
        "f_runs": F.size(F.split(match, "[^0-9]+")), "f_changes": F.size(F.split(match, "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])")),
        "f_different": F.size(F.array_distinct(F.split(F.substring(match, 1, 64), ""))),
        "f_named": flag(before.rlike(r"(token|secret|key|passw\w*|pwd|auth)\W{0,5}$") | F.lower(match).rlike("^(akia|ghp_|sk-|passw\\w*=|token=|secret=|api_?key=)")),
        "f_assigned": flag(before.rlike(r"(passw\w*|pwd|secret|token|api.?key)[\x22']?\s?[:=]\s?[\x22']?$")),
        "f_called": flag(before.rlike(r"(phone|mobile|cell|fax|call|dial|tel|telefon\w*|t[ée]l[ée]phone\w*|anruf\w*|appele\w*|llam\w*)(\s\w{1,5})?\W{0,4}$")),
        "f_zero": flag(match.startswith("0")),
        "f_number_near": flag(before.rlike(r"[0-9][\s.,:/-]*$") | after.rlike(r"^[\s.,:/-]*[0-9]")),
        "f_joined": flag(before.rlike(r"[a-z0-9]$") | after.rlike("^[A-Za-z0-9]")),
        "f_path": flag(before.rlike(r"[/\\.:@#&?=]$")),
    }
    return df.withColumns({k: v.cast("double") for k, v in made.items()})


FEATURES = ["f_kind_card", "f_kind_phone", "f_size", "f_digits", "f_digit_share", "f_upper", "f_hex", "f_marks", "f_runs",
            "f_changes", "f_different", "f_named", "f_assigned", "f_called", "f_zero", "f_number_near", "f_joined", "f_path"]


def made_up_candidates(spark: SparkSession, rows: int) -> DataFrame:
    """Invented candidates with labels: 1 for personal data and credentials, 0 for dates, codes, counts and long words."""
    def digits(n: int, salt: int) -> Column:
        return F.lpad(F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(10**n)).cast("string"), n, "0")

    hexed = lambda n, salt: F.left(F.sha2(F.concat("id", F.lit(salt)).cast("string"), 256), F.lit(n))
    letters = lambda n, salt: F.left(F.translate(hexed(64, salt), "0123456789abcdef", "aeionrstlhdmucgp"), F.lit(n))
    card, phone, secret = (KINDS.index(k) for k in ("card", "phone", "secret"))
    words, dash, line, zero = F.lit("the order of "), F.lit("-"), F.lit("="), F.lit("0")
    shapes = [
        (card, 1, digits(16, 1), words), (card, 1, F.concat_ws("-", *(digits(4, i) for i in range(4))), words),
        (card, 1, F.concat_ws(" ", *(digits(4, i) for i in range(4))), F.lit("card: ")), (card, 1, digits(15, 2), words),
        (card, 1, F.concat_ws(" ", *(digits(4, i) for i in range(4))), F.concat(digits(4, 7), F.lit(" "))), (card, 1, digits(16, 1), F.concat(digits(16, 7), F.lit(" "))),
        (card, 1, F.concat_ws("-", digits(4, 1), digits(6, 2), digits(5, 3)), F.concat(digits(2, 7), F.lit(", "))),
        (card, 1, F.concat_ws(" ", digits(4, 1), digits(6, 2), digits(5, 3)), words),
        (phone, 1, F.concat(F.lit("("), digits(3, 1), F.lit(") "), digits(3, 2), dash, digits(4, 3)), words),
        (phone, 1, F.concat_ws("-", digits(3, 1), digits(3, 2), digits(4, 3)), F.lit("call ")),
        (phone, 1, F.concat_ws(" ", F.concat(zero, digits(2, 1)), digits(4, 2), digits(4, 3)), words),
        (phone, 1, F.concat_ws(" ", F.concat(zero, digits(1, 1)), *(digits(2, i) for i in range(2, 6))), words),
        (phone, 1, F.concat(zero, digits(2, 1), F.lit("/"), digits(7, 2)), words), (phone, 1, F.concat(zero, digits(3, 1), F.lit(" "), digits(6, 2)), words),
        (phone, 1, F.concat_ws(" ", *(digits(3, i) for i in range(3))), F.lit("call ")), (phone, 1, digits(10, 1), F.lit("phone: ")),
        (phone, 1, F.concat(zero, digits(9, 1)), F.lit("call us on ")), (phone, 1, digits(9, 1), F.lit("tel. ")),
        (secret, 1, letters(18, 7), F.lit("password: ")), (secret, 1, letters(14, 8), F.lit('token = "')), (secret, 1, letters(22, 9), F.lit("secret=")),
        (secret, 1, hexed(40, 1), F.lit('the token = "')), (secret, 1, hexed(32, 2), F.lit("secret: ")),
        (secret, 1, F.concat(F.lit("AKIA"), F.upper(hexed(16, 3))), words), (secret, 1, F.concat(F.lit("password="), hexed(12, 4)), words),
        (secret, 1, F.concat(F.lit("ghp_"), hexed(36, 5)), words), (secret, 1, hexed(40, 6), words),
        (card, 0, F.concat_ws("-", F.lit("2019"), digits(2, 1), digits(2, 2), digits(4, 3)), F.lit("on ")),
        (card, 0, F.concat_ws(" ", *(digits(2, i) for i in range(7))), F.lit("rows 12 ")), (card, 0, digits(13, 3), F.lit("isbn 97 ")),
        (card, 0, digits(14, 4), F.lit("/archive/")), (card, 0, F.concat_ws(" ", *(digits(3, i) for i in range(5))), F.lit("7 ")),
        (phone, 0, F.concat_ws(" ", digits(3, 1), digits(3, 2), digits(4, 3)), F.lit("sums 41 ")),
        (phone, 0, F.concat_ws(".", digits(2, 1), digits(3, 2), digits(4, 3)), F.lit("v1.")),
        (phone, 0, F.concat_ws(" ", *(digits(3, i) for i in range(3))), words), (phone, 0, digits(10, 2), words), (phone, 0, digits(10, 2), F.lit("id: ")),
        (phone, 0, digits(8, 2), F.lit("on ")), (phone, 0, F.concat(zero, digits(8, 2)), F.lit("part no. ")), (phone, 0, digits(7, 2), words),
        (phone, 0, F.concat_ws(" ", F.concat(zero, digits(1, 1)), *(digits(2, i) for i in range(2, 6))), F.lit("drawn: 12 ")),
        (secret, 0, letters(14, 7), F.lit("the secret ")), (secret, 0, letters(16, 8), F.lit("of a token ")), (secret, 0, letters(13, 9), F.lit("note: ")),
        (secret, 0, letters(18, 1), words), (secret, 0, F.concat(letters(9, 2), dash, letters(11, 3)), words),
        (secret, 0, F.concat(letters(8, 2), F.lit("/"), letters(7, 3), F.lit("/"), digits(4, 1)), F.lit("https:/")),
        (secret, 0, F.concat(F.initcap(letters(12, 4)), F.initcap(letters(9, 5))), words), (secret, 0, F.repeat(line, 24), words),
        (secret, 0, digits(14, 5), F.lit("at 3 ")), (secret, 0, F.concat_ws("-", F.lit("2021"), digits(2, 1), digits(2, 2), letters(8, 3)), words),
    ]
    row = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(float(y)).alias("label"), m.alias("match"), b.alias("before")) for k, y, m, b in shapes])
    return spark.range(0, rows, 1, 1).select("id", F.element_at(row, (F.pmod(F.xxhash64("id"), F.lit(len(shapes))) + 1).cast("int")).alias("r")).select(
        "id", "r.*", F.when(F.col("id") % 3 == 0, F.lit(". The ")).when(F.col("id") % 3 == 1, F.lit('" and ')).otherwise(F.lit("")).alias("after"))


@dataclass
class SpanModel:
    """Boosted trees and the least score at which each kind is selected."""

    trees: GBTClassificationModel
    least: dict[int, float]

    def selected(self, candidates: DataFrame) -> DataFrame:
        scored = _scored(self.trees, candidates)
        least = F.create_map(*[F.lit(x) for pair in self.least.items() for x in pair])
        return scored.where(F.col("score") >= least[F.col("kind")])


def _scored(trees: GBTClassificationModel, candidates: DataFrame) -> DataFrame:
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features(candidates))
    return trees.transform(vectors).withColumn("score", vector_to_array("probability")[1]).drop(
        *FEATURES, "features", "rawPrediction", "probability", "prediction")


def train(spark: SparkSession, rows: int = TRAINING_ROWS, precision: float = PRECISION) -> SpanModel:
    """Fit the trees to made-up candidates; set each kind's threshold where held-out rows above it are nearly all right."""
    made = features(made_up_candidates(spark, rows))
    vectors = staged(made.select("id", "kind", "label", *FEATURES), "candidates", work_root(spark, "span-model")).coalesce(1)
    held = F.pmod(F.xxhash64("id", F.lit(5)), F.lit(100)) < int(100 * HELD_OUT)
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(vectors).cache()
    trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=1).fit(data.where(~held))
    tested = trees.transform(data.where(held)).select("kind", "label", vector_to_array("probability")[1].alias("score")).collect()
    data.unpersist()
    least = {}
    for kind in {r.kind for r in tested}:
        own = sorted(((r.score, r.label) for r in tested if r.kind == kind), reverse=True)
        right, best = 0.0, 1.0
        for n, (score, label) in enumerate(own, 1):
            right += label
            if right / n >= precision and (n == len(own) or own[n][0] < score):
                best = score
        least[kind] = max(best, 0.5)
    return SpanModel(trees, least)


def find_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Spans by ``key`` (a struct of ``doc_id`` and a hash of the text): ``start``, ``end``, ``kind`` and whether a rule found them.

    A proposed span that overlaps one of a rule is dropped, as is a card number
    with a wrong sum that overlaps one with the right sum.
    """
    keyed = docs.select(key_of().alias("key"), "text").where("text is not null and text <> ''")
    every = spans_of(keyed)
    both = staged(every, "spans", work_root(docs.sparkSession, "personal-data"))
    columns = ["key", "start", "end", "kind", "proposed", "valid"]
    chosen = model.selected(both.where("proposed").distinct()).select(columns)
    joined = both.where("not proposed").select(columns).unionByName(chosen).distinct()
    ahead = Window.partitionBy("key").orderBy("start", "proposed", F.desc("valid"), "end", "kind")
    behind = Window.partitionBy("key").orderBy(F.desc("start"), "proposed", F.desc("valid"), "end", "kind")
    clear = {}
    for name, strong in (("rule", ~F.col("proposed")), ("valid", F.col("valid"))):
        reached = F.max(F.when(strong, F.col("end"))).over(ahead)
        following = F.min(F.when(strong, F.col("start"))).over(behind)
        clear[f"clear_of_{name}"] = (F.coalesce(reached, F.lit(0)) <= F.col("start")) & (F.coalesce(following, F.col("end")) >= F.col("end"))
    wrong = (F.col("kind") == KINDS.index("card")) & ~F.col("valid")
    return joined.withColumns(clear).where(~F.col("proposed") | (F.col("clear_of_rule") & (F.col("clear_of_valid") | ~wrong))).drop("valid", *clear)


def key_of() -> Column:
    return F.struct(F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash"))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def report(docs: DataFrame, model: SpanModel) -> DataFrame:
    """One row per document: ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` (rule matches), ``base_spans`` and ``spans``.

    Spans are written ``kind:start:end`` by start, then kind, in characters,
    joined by commas.  Null and empty texts have none.  Every repeated row gets
    the same result; a null ``doc_id`` stays null; other columns are ignored.
    """
    spans = F.sort_array(F.collect_list(F.struct("start", "kind", "end", "proposed")))
    found = find_spans(docs, model).groupBy("key").agg(spans.alias("all"))
    rows = docs.select("doc_id", key_of().alias("key")).join(found.withColumnRenamed("key", "found"), F.col("key").eqNullSafe(F.col("found")), "left")
    every = F.coalesce("all", F.array().cast("array<struct<start:long,kind:int,end:long,proposed:boolean>>"))
    base = F.filter(every, lambda s: ~s["proposed"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(RULES)]
    return rows.select("doc_id", *counts, _listed(base).alias("base_spans"), _listed(every).alias("spans"))


def redact(docs: DataFrame, model: SpanModel, text_length: str | None = None) -> DataFrame:
    """The documents with each found span replaced by its kind in brackets; overlapping spans become one.

    All columns stay; ``text_length`` names one to bring up to date.
    """
    order = Window.partitionBy("key").orderBy("start", "kind", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = find_spans(docs, model).withColumn("run", F.sum(F.when(F.coalesce(reached, F.lit(0)) > F.col("start"), 0).otherwise(1)).over(order))
    merged = runs.groupBy("key", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("kind", F.struct("start", "kind")).alias("kind"))
    before = F.coalesce(F.lag("end").over(Window.partitionBy("key").orderBy("start")), F.lit(0))
    found = merged.withColumn("from", before).groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "from", "end", "kind"))).alias("found_spans"))
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    own = F.struct(*[F.col(c).alias(c) for c in docs.columns]).alias("row")
    joined = docs.select(own, key_of().alias("key")).join(found.withColumnRenamed("key", "found"), F.col("key").eqNullSafe(F.col("found")), "left")
    text, spans = F.col("row.text"), F.col("found_spans")
    parts = F.transform(spans, lambda s: F.concat(F.substring(text, (s["from"] + 1).cast("int"), (s["start"] - s["from"]).cast("int")), names[s["kind"]]))
    last = F.substring(text, (F.element_at(spans, -1)["end"] + 1).cast("int"), F.char_length(text))
    clean = F.when(spans.isNotNull(), F.concat(F.array_join(parts, ""), last)).otherwise(text)
    row = F.col("row").withField("text", clean)
    if text_length in docs.columns:
        row = row.withField(text_length, F.char_length(clean).cast(docs.schema[text_length].dataType))
    return joined.select(row.alias("row")).select("row.*")
