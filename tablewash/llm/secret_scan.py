"""Secrets in texts: known forms, and strings too random to be words.

``find_secrets`` reports assignments of passwords, tokens and keys, cloud access keys
and long hexadecimal strings. Other long strings of letters and digits are judged by
Shannon entropy: a window slides over the string, symbol counts are updated by the one
symbol that enters and the one that leaves, and the most random window counts. Each
character class has its own threshold, which 98 of 100 random windows of its alphabet
reach at least. Long words and names reach those of small alphabets too, but are told by
their letter pairs. Strings on the allow list (UUIDs, placeholders, counting sequences)
are never reported by entropy.

All of it is Spark expressions in one pass over the rows, without a shuffle.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.spans import as_text, clear_of, count_kind, labelled, locate, matches
from tablewash.llm.tables import read_table

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
LEAST_ASSIGNED = 8

WINDOW = 20
#: A whole string of at least one window.
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}+"
ALPHABET = string.ascii_letters + string.digits + "+/_=-"
HEX_ONLY = r"^[0-9a-fA-F]+$"
#: Character class: (pattern of the whole string, least entropy of a window in bits). The first that fits counts.
CLASSES = {
    "hex": (HEX_ONLY, 2.85),
    "letters of one case": (r"^(?:[a-z]+|[A-Z]+)$", 3.2),
    "one case and digits": (r"^(?:[a-z0-9]+|[A-Z0-9]+)$", 3.35),
    "letters": (r"^[A-Za-z]+$", 3.55),
    "base64": (r"", 3.6),
}
#: Strings with a digit count as random from here on, whatever their letters.
SURELY_RANDOM = 3.95
#: Letter pairs that make up most of English, German, French and Spanish words, and a fifth of random ones.
WORD_PAIRS = (
    "ab|ac|ad|ag|ai|al|am|an|ap|ar|as|at|au|av|be|bl|ca|ce|ch|ci|ck|co|ct|de|di|do|ea|eb|ec|ed|ee|eg|ei|el|em|en|er|es|et|eu|ex|"
    "fa|fi|fo|ft|ge|gh|gr|ha|he|hi|ho|ht|ia|ic|id|ie|ig|il|im|in|io|ir|is|it|iv|ka|ke|la|ld|le|li|ll|lo|ly|ma|me|mi|mo|mp|na|nc|nd|ne|ng|ni|no|ns|nt|"
    "od|of|ol|om|on|op|or|os|ot|ou|pa|pe|pl|po|pr|qu|ra|re|ri|ro|rs|rt|sa|sc|se|sh|si|so|sp|ss|st|su|ta|te|th|ti|tl|to|tr|ts|tu|ty|"
    "uc|ue|ui|um|un|ur|us|ut|ux|ve|vi|ze|zu"
)
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)example|placeholder|changeme|xxxx",
    r"(?i)abcdefgh|01234567|12345678",
    r"^[0-9+/_=-]+$",
)


def window_entropy(text: Column, alphabet: str, window: int = WINDOW) -> Column:
    """Highest entropy in bits of any ``window`` characters of ``text`` (at least that long)."""
    weight = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 1)])
    codes = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(alphabet), c))
    # Each step knows the symbol that enters and the one that leaves (0: none yet).
    steps = F.zip_with(
        F.filter(codes, lambda c: c > 0),
        F.concat(F.array_repeat(F.lit(0), window), F.filter(codes, lambda c: c > 0)),
        lambda new, old: F.struct(new.alias("new"), old.alias("old")),
    )

    def slide(state: Column, step: Column) -> Column:
        counts, new, old = state["counts"], step["new"], step["old"]
        entering, leaving = F.get(counts, new), F.get(counts, old)
        change = F.get(weight, entering + 1) - F.get(weight, entering)
        change += F.when(old > 0, F.get(weight, leaving - 1) - F.get(weight, leaving)).otherwise(F.lit(0.0))
        total = state["total"] + F.when(new == old, F.lit(0.0)).otherwise(change)
        moved = F.when(new == old, counts).otherwise(
            F.transform(counts, lambda n, i: n + F.when(i == new, 1).otherwise(0) - F.when((i == old) & (old > 0), 1).otherwise(0))
        )
        full = state["seen"] + 1 >= window
        return F.struct(
            (state["seen"] + 1).alias("seen"),
            moved.alias("counts"),
            total.alias("total"),
            F.when(full, F.least(state["least"], total)).otherwise(state["least"]).alias("least"),
        )

    start = F.struct(
        F.lit(0).alias("seen"), F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"),
        F.lit(0.0).alias("total"), F.lit(window * math.log2(window)).alias("least"),
    )
    # Steps past the string's end have no new symbol.
    steps = F.filter(steps, lambda s: s["new"].isNotNull())
    return F.aggregate(steps, start, slide, lambda s: F.lit(math.log2(window)) - s["least"] / window)


def reads_like_words(text: Column) -> Column:
    """Whether over half of the letter pairs are common ones, with one to spare for short texts."""
    lower = F.lower(text)
    return F.regexp_count(lower, F.lit(f"(?={WORD_PAIRS})")) >= F.regexp_count(lower, F.lit("(?=[a-z]{2})")) / 2 + 1


def looks_random(text: Column) -> Column:
    """Not on the allow list, over the threshold of its character class, and not made of words."""
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | text.rlike(pattern)
    is_hex = text.rlike(HEX_ONLY)
    least = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES.values()):
        least = F.when(text.rlike(pattern), F.lit(bits)).otherwise(least)
    # Words with a digit need the entropy that no word reaches, words without one are never random.
    wordy = F.when(text.rlike("[0-9]"), F.lit(SURELY_RANDOM))
    needed = F.when(~is_hex & reads_like_words(text), wordy).otherwise(least)
    entropy = window_entropy(F.when(is_hex, F.lower(text)).otherwise(text), ALPHABET)
    return F.when(allowed | needed.isNull(), F.lit(False)).otherwise(entropy >= needed)


def find_secrets(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and ``secrets``, an array of (start, kind_order, end, kind, text).

    Kinds: ``assign``, ``access``, ``hex``, and ``entropy`` for random strings outside the others.
    Null and empty texts have no secrets; repeated rows stay repeated; other columns are dropped."""
    found = df.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    found = found.select(
        id_col, "body",
        matches(F.col("body"), ASSIGN).alias("assign"),
        F.when(F.col("body").contains("AKIA"), matches(F.col("body"), ACCESS)).otherwise(F.array().cast("array<string>")).alias("access"),
        matches(F.col("body"), HEX).alias("hex"),
        matches(F.col("body"), CANDIDATE).alias("random"),
    )
    body = F.col("body")
    assigned = F.filter(locate(body, F.col("assign"), ASSIGN), lambda s: F.length(F.regexp_extract(s["hit"], ASSIGN, 1)) >= LEAST_ASSIGNED)
    base = F.concat(
        labelled(assigned, "assign", 0),
        labelled(locate(body, F.col("access"), ACCESS), "access", 1),
        labelled(locate(body, F.col("hex"), HEX), "hex", 2),
    )
    found = found.select(id_col, base.alias("base"), locate(body, F.col("random"), CANDIDATE).alias("random"))
    random = F.filter(clear_of(F.col("random"), F.col("base")), lambda s: looks_random(s["hit"]))
    every = F.when(F.size("random") > 0, F.concat(F.col("base"), labelled(random, "entropy", 3))).otherwise(F.col("base"))
    return found.select(id_col, F.array_sort(every).alias("secrets"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: secrets of each known kind, a digest of their places, and the places of all."""
    found = find_secrets(read_table(spark, base_dir, "documents"))
    spans = F.col("secrets")
    return found.select(
        "doc_id",
        *[count_kind(spans, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(as_text(F.filter(spans, lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        as_text(spans).alias("spans"),
        count_kind(spans, "entropy").alias("n_entropy"),
    )
