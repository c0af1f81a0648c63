"""Model registry state as queries over an append-only event table.

Events carry a unique ``seq`` that orders them (``ts`` may disagree with it).
Versions, stages and aliases are derived by joins and grouped aggregates, so
the replay is declarative: no event loop runs on the Spark driver.

A version's stage after replay is its last valid own transition, unless a
later transition of another version of the same name into that same stage
(Staging or Production) carried the archive flag, which archives it. A
transition naming a version not registered before it is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARCHIVING_STAGES = ("Staging", "Production")
EVENT_SCHEMA = ("seq bigint, ts timestamp_ntz, name string, action string, version int, run_id string, stage string, "
                "archive_existing boolean, alias string, path string, description string, tags map<string,string>")


def model_versions(events: DataFrame) -> DataFrame:
    """Register events numbered 1, 2, ... per name in ``seq`` order, newest flagged latest."""
    reg = events.where(F.col("action") == "register")
    w = Window.partitionBy("name").orderBy("seq")
    numbered = reg.select("name", F.row_number().over(w).cast("int").alias("version"), "run_id", "path",
                          "description", "tags", F.col("ts").alias("registered_at"), F.col("seq").alias("_reg_seq"))
    top = Window.partitionBy("name")
    return numbered.withColumn("is_latest", F.col("version") == F.max("version").over(top))


def _valid_transitions(events: DataFrame, versions: DataFrame) -> DataFrame:
    tr = events.where(F.col("action") == "transition").select("name", "version", "stage", "archive_existing", "seq")
    return tr.join(versions.select("name", "version", "_reg_seq"), on=["name", "version"]).where(
        F.col("seq") > F.col("_reg_seq"))


def current_stages(events: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Stage of every registered version after replaying transitions in ``seq`` order.

    ``versions`` defaults to those the events register.
    """
    versions = model_versions(events) if versions is None else versions
    valid = _valid_transitions(events, versions)
    last = valid.groupBy("name", "version").agg(
        F.max_by("stage", "seq").alias("_stage"), F.max("seq").alias("_seq"))
    flagged = valid.where(F.col("archive_existing") & F.col("stage").isin(*ARCHIVING_STAGES)).select(
        "name", F.col("stage").alias("_stage"), F.col("version").alias("_by"), F.col("seq").alias("_at"))
    state = versions.select("name", "version").join(last, on=["name", "version"], how="left")
    archived = (state.join(flagged, on=["name", "_stage"])
                .where((F.col("_at") > F.col("_seq")) & (F.col("_by") != F.col("version")))
                .select("name", "version").distinct().withColumn("_archived", F.lit(True)))
    return (state.join(archived, on=["name", "version"], how="left")
            .select("name", "version",
                    F.when(F.col("_archived"), F.lit("Archived"))
                    .otherwise(F.coalesce(F.col("_stage"), F.lit("None"))).alias("stage")))


def current_aliases(events: DataFrame) -> DataFrame:
    """The version each (name, alias) names now: the alias event with the greatest seq."""
    al = events.where(F.col("action") == "alias")
    win = F.max_by(F.struct("version", "seq", "ts"), "seq")
    return al.groupBy("name", "alias").agg(win.alias("_w")).select(
        "name", "alias", F.col("_w.version").alias("version"), F.col("_w.seq").alias("seq"),
        F.col("_w.ts").alias("set_at"))


def resolve_models(events: DataFrame, refs=("latest", "Production", "Staging", "champion", "candidate", "1")) -> DataFrame:
    """Resolve references per model name to a version and bundle path (null when none matches).

    'latest' is the highest version, a stage the highest version currently in
    it, an alias its current version, a digit string that version.
    """
    versions = model_versions(events)
    names = events.select("name").distinct()
    stages = current_stages(events)
    aliases = current_aliases(events)
    candidates = (
        versions.groupBy("name").agg(F.max("version").alias("version")).withColumn("ref", F.lit("latest"))
        .unionByName(stages.groupBy("name", F.col("stage").alias("ref")).agg(F.max("version").alias("version")))
        .unionByName(aliases.select("name", F.col("alias").alias("ref"), "version"))
        .unionByName(versions.select("name", F.col("version").cast("string").alias("ref"), "version")))
    ref_rows = names.select("name", F.explode(F.array(*[F.lit(r) for r in refs])).alias("ref"))
    chosen = ref_rows.join(candidates, on=["name", "ref"], how="left")
    known = versions.select("name", "version", "path", F.lit(True).alias("known"))
    return (chosen.join(known, on=["name", "version"], how="left")
            .select("name", "ref", F.when(F.col("known"), F.col("version")).alias("version"), "path"))


def stage_history(events: DataFrame) -> DataFrame:
    """Stages as validity intervals: ``name``, ``version``, ``stage``, ``since`` and ``until`` (null: to this day).

    The state at a time is the replay, in ``seq`` order, of the events dated up
    to then. ``ts`` need not follow ``seq``, so it is replayed for each time at
    which an event of that name is dated. This costs the square of the number of
    events per name, which are a person's or a job's decisions, never data rows.
    A version has no interval before its register event.
    """
    points = events.select("name", F.col("ts").alias("since")).distinct()
    key = F.struct("name", "since").alias("name")

    def known_by(rows: DataFrame, dated: str) -> DataFrame:
        seen = rows.join(points, "name").where(F.col(dated) <= F.col("since"))
        return seen.select(key, *[c for c in rows.columns if c != "name"])

    states = current_stages(known_by(events, "ts"), known_by(model_versions(events), "registered_at"))
    states = states.select("name.name", "version", "stage", "name.since")
    until = F.lead("since").over(Window.partitionBy("name", "version").orderBy("since"))
    return states.withColumn("until", until)
