"""Personal data in texts: known forms, then identifiers known only by their context.

``find_identifiers`` first reports e-mail addresses, IP addresses, card numbers (Luhn)
and phone numbers. These are the seeds of a bootstrap. The two words before an entity
are its lexical pattern. Patterns and instances form a graph that is scored in turns: a
pattern is as good as the instances it introduces, an unknown instance as good as the
patterns that introduce it. Strings with digits that good patterns introduce are
reported as kind ``context``: customer numbers, foreign phone formats, mistyped cards.
Scores only rise, so the turns end when no pattern and no instance passes anew.

The texts are read once; the graph holds only short strings. All steps are Spark
expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.spans import as_text, clear_of, count_kind, labelled, locate, matches
from tablewash.llm.tables import kept, read_table

_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
#: A run of characters is tried from its start only (or from where the last match ended): long runs stay cheap.
EMAIL = rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_IN_RANGE = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9][0-9]?)(?:\.(?!$)|$)){4}$"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A word with a digit in it, six or more characters long.
CODE = r"(?<![A-Za-z0-9-])(?=[A-Za-z-]*[0-9])[A-Za-z0-9-]{6,}+"
_PIECE = r"(?=[A-Za-z-]*[0-9])[A-Za-z0-9-]++"
#: Words with digits joined by single spaces, dots, slashes or brackets; a bank's four letters may stand between them.
GROUP = rf"(?:\((?=[A-Za-z0-9-]++\)[\x20./]?[A-Za-z-]*[0-9])|(?<![A-Za-z0-9-])){_PIECE}(?:\)?[\x20./]?\(?(?:[A-Z]{{4}}\x20)?{_PIECE})*+"
#: Characters of a group that can be one identifier; the longest account numbers take 42 in fours.
GROUP_SIZES = (6, 42)

CONTEXT = 60
LEAST_SUPPORT = 5.0
LEAST_PRECISION = 0.6
LEAST_CONFIDENCE = 0.8


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    digits = F.filter(F.split(F.reverse(number), ""), lambda c: c != "")
    doubled = F.transform(digits, lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), c.cast("int"))))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _digits(span: Column) -> Column:
    return F.regexp_replace(span["hit"], "[^0-9]", "")


def _pattern(before: Column) -> Column:
    """The last two words before an entity, or empty."""
    return F.regexp_extract(F.lower(before), r"(\S+\s+\S+)\s*$", 1)


def _unknown(groups: Column, known: Column) -> Column:
    """Candidates: whole groups, or the single words of those too long or partly known."""
    fits = lambda g: ~F.exists(known, lambda t: (t["start"] < g["end"]) & (g["start"] < t["end"])) & (F.length(g["hit"]) <= GROUP_SIZES[1])

    def words(group: Column) -> Column:
        inside = locate(group["hit"], matches(group["hit"], CODE), CODE, CONTEXT)
        return F.transform(inside, lambda s: F.struct(
            (group["start"] + s["start"]).alias("start"), (group["start"] + s["end"]).alias("end"), s["hit"].alias("hit"),
            F.right(F.concat(group["before"], F.left(group["hit"], s["start"])), F.lit(CONTEXT)).alias("before"),
        ))

    whole = F.filter(groups, lambda g: fits(g) & (F.length(g["hit"]) >= GROUP_SIZES[0]))
    return F.concat(whole, clear_of(F.flatten(F.transform(F.filter(groups, lambda g: ~fits(g)), words)), known))


def _discovered(found: DataFrame) -> DataFrame | None:
    """Unknown strings that good patterns introduce: (row_no, start, end, text), or None if there are none."""
    mentions = found.select("row_no", F.explode("mentions").alias("m")).select("row_no", "m.*")
    edges = kept(
        mentions.where(F.col("pattern") != "").groupBy("pattern", "hit").agg(F.max(F.col("seed").cast("double")).alias("seed")),
        "identifier-graph",
    )
    scored, passed = edges.withColumn("confidence", F.col("seed")), None
    while True:
        patterns = scored.groupBy("pattern").agg(F.sum("confidence").alias("support"), F.count("*").alias("instances"))
        patterns = patterns.withColumn("precision", F.col("support") / (F.col("instances") + 1))
        patterns = kept(patterns.where((F.col("support") >= LEAST_SUPPORT) & (F.col("precision") >= LEAST_PRECISION)), "identifier-patterns")
        unseen = edges.where(F.col("seed") == 0).join(patterns, "pattern").groupBy("hit").agg(
            (1 - F.exp(F.sum(F.log1p(-F.col("precision"))))).alias("confidence")
        )
        instances = kept(unseen, "identifier-instances")
        if instances.isEmpty():
            return None
        sure = instances.where(F.col("confidence") >= LEAST_CONFIDENCE).select("hit")
        before, passed = passed, (patterns.count(), sure.count())
        if passed == before:
            break
        scored = edges.join(instances, "hit", "left").withColumn("confidence", F.greatest("seed", F.coalesce("confidence", F.lit(0.0))))
    return mentions.where(~F.col("seed")).join(sure, "hit").select("row_no", "start", "end", "hit")


def find_identifiers(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and ``identifiers``, an array of (start, kind_order, end, kind, text).

    Kinds: ``email``, ``ip``, ``card``, ``phone`` and ``context``. Null and empty texts have
    none; repeated rows stay repeated; other columns are dropped."""
    body = F.col("body")
    found = df.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    none = F.array().cast("array<string>")
    found = found.select(
        id_col, "body",
        F.when(body.contains("@"), matches(body, EMAIL)).otherwise(none).alias("email"),
        matches(body, IP).alias("ip"),
        matches(body, CARD).alias("card"),
        F.when(body.contains("+"), matches(body, PHONE)).otherwise(none).alias("phone"),
        matches(body, GROUP).alias("group"),
    )
    at = {kind: locate(body, F.col(kind), pattern, CONTEXT) for kind, pattern in (("email", EMAIL), ("ip", IP), ("card", CARD), ("phone", PHONE), ("group", GROUP))}
    size = lambda s: F.length(_digits(s))
    found = found.select(
        id_col,
        at["email"].alias("email"),
        F.filter(at["ip"], lambda s: s["hit"].rlike(IP_IN_RANGE)).alias("ip"),
        F.filter(at["card"], lambda s: F.when(size(s).between(14, 19), passes_luhn(_digits(s))).otherwise(F.lit(False))).alias("card"),
        F.filter(at["phone"], lambda s: size(s).between(10, 15)).alias("phone"),
        at["group"].alias("group"),
    )
    kinds = ("email", "ip", "card", "phone")
    mention = lambda spans, seed: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["hit"].alias("hit"), _pattern(s["before"]).alias("pattern"), F.lit(seed).alias("seed")))
    known = F.concat(*kinds)
    found = found.select(
        F.monotonically_increasing_id().alias("row_no"),
        F.col(id_col).alias("row_id"),
        F.concat(*[labelled(F.col(kind), kind, i) for i, kind in enumerate(kinds)]).alias("base"),
        F.concat(mention(known, True), mention(_unknown(F.col("group"), known), False)).alias("mentions"),
    )
    found = kept(found, "identifiers")
    more = _discovered(found)
    if more is None:
        return found.select(F.col("row_id").alias(id_col), F.array_sort("base").alias("identifiers"))
    spans = more.groupBy("row_no").agg(F.collect_list(F.struct("start", "end", "hit")).alias("more"))
    both = found.select("row_no", "row_id", "base").join(spans, "row_no", "left")
    extra = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.concat("base", labelled(F.col("more"), "context", len(kinds))))
    return both.select(F.col("row_id").alias(id_col), F.array_sort(extra).alias("identifiers"))


def document_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: personal data of each known kind, a digest of its places, and the places of all."""
    found = find_identifiers(read_table(spark, base_dir, "documents"))
    spans = F.col("identifiers")
    return found.select(
        "doc_id",
        *[count_kind(spans, kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(as_text(F.filter(spans, lambda s: s["kind"] != "context")), 256).alias("base_sha256"),
        as_text(spans).alias("spans"),
        count_kind(spans, "context").alias("n_context"),
    )
