"""Session jobs: each transformation is saved as a numbered step table.

The session folder lives under the cluster's checkpoint root. Each step is read
back from its written table before the next one runs, which cuts the lineage
(a lost executor recomputes from the last step, not from the source). Row counts
and changed cells come from ``observe`` on the step's own write: no extra scan.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.currency import round_2dp
from tablewash.functions.phones import normalize_phone
from tablewash.functions.text import normalize_text_expr, strip_ws
from tablewash.operators.changes import change_cells
from tablewash.operators.dedup import remove_duplicates
from tablewash.operators.edits import apply_edits, classify_edits, edit_report
from tablewash.operators.predicates import Condition, Or, describe
from tablewash.operators.rows import remove_rows
from tablewash.operators.squash import Strategy, squash, squash_originals, squash_report
from tablewash.operators.templates import Template, split_join
from tablewash.plans.dedup import PROVENANCE
from tablewash.plans.edits import EDITED_COLUMNS, NEW_FIELDS
from tablewash.sources.csv_files import read_csv, write_csv
from tablewash.sources.steps import StepStore
from tablewash.sources.tables import contacts, read_table, table_path
from tablewash.workspace import work_dir

SESSION_NAME = "Contact Export"


def start(spark: SparkSession, base_dir: str, name: str = SESSION_NAME) -> StepStore:
    """A new session over ``contact_rows`` in a fresh folder under the checkpoint root."""
    parent = work_dir(spark, "sessions")
    return StepStore.create(contacts(spark, base_dir), parent, name, table_path(base_dir, "contact_rows"), "contact_rows")


def start_session(spark: SparkSession, base_dir: str) -> DataFrame:
    """Step 1 of a new session: the contact table as it came, read back."""
    return start(spark, base_dir).current()


def save_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """The contact table saved as step 2 ('02_normalize_phones_dashes') and read back."""
    store = start(spark, base_dir)
    return store.save(contacts(spark, base_dir), "Normalize Phones Dashes")


def _rewrite(df: DataFrame, exprs: dict, label: str):
    """A step rewriting some columns: the output DataFrame and a function giving its
    rows and changed cells, observed on the step's own write."""
    obs = Observation(label)
    new_cols = {c: f"__new_{i}" for i, c in enumerate(exprs)}
    staged = df.select("*", *[e.alias(new_cols[c]) for c, e in exprs.items()])
    changed = sum((F.count_if(~F.col(c).eqNullSafe(F.col(n))) for c, n in new_cols.items()), F.lit(0))
    staged = staged.observe(obs, F.count(F.lit(1)).alias("rows"), changed.alias("changed"))
    out = staged.select(*[F.col(new_cols[c]).alias(c) if c in new_cols else F.col(c) for c in df.columns])

    def metrics():
        m = obs.get
        return {"rows_before": m["rows"], "rows_after": m["rows"], "cells_changed": m["changed"]}

    return out, metrics


def _save_observed(store: StepStore, out: DataFrame, obs: Observation, label: str, details: dict, metrics) -> DataFrame:
    """Save the step (its write fills the observation), then log the metrics."""
    return store.save(out, label, details, lambda: metrics(obs.get))


#: Rewrites of one column by the name under which a session records them.
REWRITES = {
    "strip": strip_ws,
    "title": lambda c: normalize_text_expr(c, "title"),
    "lowercase": lambda c: F.lower(c),
    "phone_dashes": lambda c: normalize_phone(c, "dashes")["value"],
    "round_2dp": round_2dp,
}

#: The usual cleaning: each step's label and parameters.
CLEANING = [
    ("Normalize Cols Strip", {"rewrite": "strip", "columns": ["name", "city", "company", "email"]}),
    ("Normalize Cols Title", {"rewrite": "title", "columns": ["city"]}),
    ("Normalize Cols Lowercase", {"rewrite": "lowercase", "columns": ["email"]}),
    ("Normalize Phones Dashes", {"rewrite": "phone_dashes", "columns": ["phone"]}),
    ("Normalize Currency Round 2dp", {"rewrite": "round_2dp", "columns": ["amount"]}),
    ("Remove Rows", {"remove_where": ["email", "equals", ""]}),
    ("Remove Duplicates", {"ignoring": PROVENANCE}),
]


def run_steps(store: StepStore, steps, key: str = "row_id") -> None:
    """Save one step per (label, parameters) on top of the session's current one.

    Columns that the table lacks are skipped. Each log entry holds the parameters as JSON, so
    ``recorded_steps`` can read them back for another table."""
    df, rewrites = store.current(), []

    def details(parameters):
        return {"parameters": json.dumps(parameters)}

    def save_rewrites():
        # Row-local rewrites compose, so their tables can be written side by side.
        return store.save_many([rewrites.pop(0) for _ in list(rewrites)]) if rewrites else store.current()

    for label, parameters in steps:
        if "rewrite" in parameters:
            change = REWRITES[parameters["rewrite"]]
            df, metrics = _rewrite(df, {c: change(c) for c in parameters["columns"] if c in df.columns}, label)
            rewrites.append((df, label, details(parameters), metrics))
            continue
        df = save_rewrites()
        rows, kept, removed = F.count(F.lit(1)).alias("rows"), Observation("kept"), Observation("removed")
        if "remove_where" in parameters:
            column, operator, value = parameters["remove_where"]
            if column not in df.columns:
                continue
            split = remove_rows(df, Condition(column, operator, value))
            store.write_side(split.removed.observe(removed, rows), "removed_rows")
            counts = lambda m, removed=removed: (m["rows"] + removed.get["rows"], m["rows"])
            out = split.kept
        else:
            before = df.count()
            counts = lambda m, before=before: (before, m["rows"])
            out = remove_duplicates(df, exclude=[key, *parameters["ignoring"]], order_by=key)

        def metrics(m, counts=counts):
            before, after = counts(m)
            return {"rows_before": before, "rows_after": after, "rows_removed": before - after}

        df = _save_observed(store, out.observe(kept, rows), kept, label, details(parameters), metrics)
    save_rewrites()


def recorded_steps(store: StepStore) -> list[tuple[str, dict]]:
    """The (label, parameters) of a session's steps, from its log: a few rows a session."""
    recorded = store.audit().where(F.col("details")["parameters"].isNotNull()).orderBy("step", "ts")
    return [(r["action"], json.loads(r["details"]["parameters"])) for r in recorded.collect()]


def cleaned_session(spark: SparkSession, base_dir: str) -> StepStore:
    """A session that ran the usual cleaning on the contact table."""
    store = start(spark, base_dir)
    run_steps(store, CLEANING)
    return store


def clean_contacts_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """The usual cleaning chain over contact_rows, one saved step per transformation:
    strip, title-case city, lower-case email, phones to dashes, amounts to two
    decimals, drop rows without email, drop repeated rows (first kept)."""
    return cleaned_session(spark, base_dir).current()


def clean_chain_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit entries the cleaning chain writes: one per step with its action and
    the rows before and after and cells changed or rows removed."""
    m = F.col("metrics")
    return cleaned_session(spark, base_dir).audit().select(
        "step", "action",
        m["rows_before"].alias("rows_before"), m["rows_after"].alias("rows_after"),
        m["cells_changed"].alias("cells_changed"), m["rows_removed"].alias("rows_removed"),
    )


REMOVAL = Or(Condition("name", "equals", ""), Condition("status", "equals", "inactive"), Condition("amount", "contains", "-"))


def remove_rows_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows matching the condition written apart; the rest saved as the next step."""
    store = start(spark, base_dir)
    df = store.current()
    split = remove_rows(df, REMOVAL)
    removed_obs, kept_obs = Observation("removed"), Observation("kept")
    removed = store.write_side(split.removed.observe(removed_obs, F.count(F.lit(1)).alias("rows")), "removed_rows")
    kept = _save_observed(
        store, split.kept.sort("row_id").observe(kept_obs, F.count(F.lit(1)).alias("rows")), kept_obs, "Remove Rows",
        {"condition": describe(REMOVAL)},
        lambda m: {"rows_before": m["rows"] + removed_obs.get["rows"], "rows_after": m["rows"], "rows_removed": removed_obs.get["rows"]},
    )
    return kept.select("row_id", F.lit(False).alias("removed")).unionByName(removed.select("row_id", F.lit(True).alias("removed")))


CONTACT_STRATEGIES = {
    "name": "majority",
    "phone": "first",
    "amount": "last",
    "city": "majority",
    "company": "majority",
    "status": "majority",
    "tags": Strategy("concatenate", ", ", deduplicate=True),
    "note": "remove",
}


def squash_contacts_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows sharing an email merged by per-column strategies, saved as a step;
    originals of merged groups and a per-group report written apart."""
    return _squash_contacts(spark, base_dir)[0]


def squash_contacts_originals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unchanged rows of every merged group, as the merge step wrote them beside its result."""
    return _squash_contacts(spark, base_dir)[1]["squashed_originals"]


def _squash_contacts(spark: SparkSession, base_dir: str):
    store = start(spark, base_dir)
    table = store.current()
    df = table.select("row_id", "email", "name", "phone", "amount", "city", "company", "status", "tags", "note")
    merged = squash(df, ["email"], CONTACT_STRATEGIES)
    sides = store.write_sides({"squashed_originals": squash_originals(table, ["email"]), "squash_report": squash_report(df, ["email"])})
    obs = Observation("squash")
    out = merged.select("row_id", "n_rows", "email", "name", "phone", "amount", "city", "company", "status", "tags")
    out = out.observe(obs, F.count(F.lit(1)).alias("rows"), F.sum("n_rows").alias("rows_before"))
    details = {c: (s if isinstance(s, str) else s.kind) for c, s in CONTACT_STRATEGIES.items()}
    details["key"] = "email"
    saved = _save_observed(store, out, obs, "Squash", details, lambda m: {"rows_before": m["rows_before"], "rows_after": m["rows"]})
    return saved, sides


def apply_edits_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted keyed edits applied and saved as a step; removed rows, rejected
    edits and the cell-level report written apart."""
    store = start(spark, base_dir)
    table = store.current()
    edits = read_table(spark, base_dir, "row_edits")
    classified = classify_edits(table, edits)
    result = apply_edits(table, edits, "row_id", EDITED_COLUMNS, NEW_FIELDS, classified=classified)
    removed, rejected = Observation("removed"), Observation("rejected")
    rows = F.count(F.lit(1)).alias("rows")
    store.write_sides({"removed_rows": result.removed.observe(removed, rows), "rejected_edits": result.rejected.observe(rejected, rows), "edit_report": edit_report(table, edits, classified=classified)})
    obs = Observation("edits")
    out = result.result.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("origin") == "edited").alias("edited"),
        F.count_if(F.col("origin") == "inserted").alias("added"),
    )
    return _save_observed(store, out, obs, "Manual Edit", {"key": "row_id"}, lambda m: {
        "rows_after": m["rows"], "edited": m["edited"], "added": m["added"], "removed": removed.get["rows"], "rejected": rejected.get["rows"],
    })


def change_addresses(spark: SparkSession, base_dir: str, changes: DataFrame) -> DataFrame:
    """The contact table with an ordered list of address changes applied, saved as a step.

    ``changes`` has ``place``, ``term`` and ``result``; see ``operators.changes``."""
    store = start(spark, base_dir)
    given = Observation("changes")
    counted = changes.observe(given, F.count(F.lit(1)).alias("rows")).checkpoint()
    table = store.current()
    obs = Observation("addresses")
    changed = change_cells(table.withColumn("_old", F.col("email")), "email", counted)
    out = changed.observe(obs, F.count_if(~F.col("email").eqNullSafe(F.col("_old"))).alias("changed")).select(*table.columns)
    return _save_observed(store, out, obs, "Find Replace", {"column": "email"}, lambda m: {"rules": given.get["rows"], "cells_changed": m["changed"]})


CHANNELS = [Template({"cell_value": "phone"}), Template({"cell_value": "email"}), Template({"cell_value": "company"})]


def split_join_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per contact channel (phone, email, company), saved as a step."""
    store = start(spark, base_dir)
    before = Observation("before")
    df = store.current().observe(before, F.count(F.lit(1)).alias("rows")).withColumn("_key", F.col("row_id").cast("string"))
    out = split_join(df, ["contact_key", "person", "cell_value"], {"contact_key": "_key", "person": "name"}, CHANNELS, keep=["row_id"])
    obs = Observation("split_join")
    out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
    return _save_observed(
        store, out, obs, "Split Join", {"common": "contact_key<-row_id, person<-name", "templates": "phone | email | company"},
        lambda m: {"rows_before": before.get["rows"], "rows_after": m["rows"]},
    )


def export_step_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current step written as a CSV folder with a header line, and read back."""
    store = start(spark, base_dir)
    df = store.current().drop("updated_at")
    path = store.path("export_csv")
    write_csv(df, path)
    return read_csv(spark, path, columns=df.columns, na_tokens=[])
