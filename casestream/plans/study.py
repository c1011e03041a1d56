"""A study run: the stages from raw tables to cleaned, sharded event streams.

Each stage is a declarative DataFrame plan; stage outputs that later stages read more than
once (cohort, subject table, windowed and sorted events, published streams) are written to
the run's workspace and read back. That cuts lineage (a lost executor never recomputes the
whole chain) and lets Spark plan every stage against real file sizes.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestream.functions.codes import BIRTH_CODE, raw_source
from casestream.operators import cleaning, codes, cohort, dedupe, events, subjects
from casestream.operators.ranking import position_in_large_group
from casestream.params import SPLIT_PUBLISHED_NAMES, StudyParams
from casestream.plans.workspace import Workspace
from casestream.sources import sinks
from casestream.sources.delimited import read_lookup_csv
from casestream.sources.tables import SCHEMAS, Tables, empty_table

STREAM_COLS = ["subject_id", "time", "code", "numeric_value", "text_value", "numunitid", "split", "shard", "seq"]
CLEAN_COLS = ["subject_id", "time", "code", "numeric_value", "text_value", "split", "shard", "seq"]


def published_split(col: str = "split"):
    mapping = F.create_map(*[F.lit(x) for kv in SPLIT_PUBLISHED_NAMES.items() for x in kv])
    return mapping[F.col(col)]


class StudyRun:
    """One study over the tables in ``data_dir``, writing into ``workspace``.

    ``mode`` is 'predefined' (cases from the case file) or 'registry' (cases from registry
    rows at the study site on or after the start date; no case file is read). ``log_path`` is the cross-study
    subject log; by default the run keeps its own. ``tables`` replaces the Parquet tables of ``data_dir``,
    and ``taken`` (study, subject_id) what the log says about other studies' subjects.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        workspace: Workspace | None = None,
        params: StudyParams | None = None,
        mode: str = "predefined",
        log_path: str | None = None,
        tables: Tables | None = None,
        taken: DataFrame | None = None,
    ):
        self.spark = spark
        self.tables = tables or Tables(spark, data_dir)
        self.ws = workspace or Workspace.fresh(spark, "study")
        self.p = params or StudyParams()
        if mode not in ("predefined", "registry"):
            raise ValueError(f"unknown cohort mode: {mode}")
        self.mode = mode
        self.log_path = log_path or self.ws.subject_log
        self.taken = taken

    # ---------------------------------------------------------------- cohort
    @cached_property
    def pool(self) -> DataFrame:
        return cohort.patient_pool(self.tables.patient)

    @cached_property
    def eligible_pool(self) -> DataFrame:
        """The pool without subjects logged by other studies."""
        log = cohort.read_subject_log(self.spark, self.log_path) if self.taken is None else self.taken
        return cohort.exclude_logged(self.pool, log, self.p.study)

    @cached_property
    def case_list(self) -> DataFrame:
        return empty_table(self.spark, "case_list") if self.mode == "registry" else self.tables.case_list

    @cached_property
    def case_rows(self) -> DataFrame:
        return cohort.flagged_case_rows(self.case_list, self.eligible_pool, self.p.study)

    def _materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write a stage output to the workspace and read it back (cuts lineage)."""
        sinks.write_events(df, self.ws.path(name))
        return self.spark.read.parquet(self.ws.path(name))

    @cached_property
    def cases(self) -> DataFrame:
        """Cases with matching attributes: subject_id, e_pracid, gender, yob, cancerdate."""
        if self.mode == "registry":
            built = cohort.registry_cases(
                self.tables.registry, self.eligible_pool, self.p.registry_site, self.p.start_date
            )
        else:
            built = cohort.case_demographics(self.case_rows)
        return self._materialize(built, "cases")

    @cached_property
    def controls(self) -> DataFrame:
        return cohort.eligible_controls(self.eligible_pool, self.tables.registry, self.cases)

    @cached_property
    def pairs(self) -> DataFrame:
        return cohort.match_controls(self.cases, self.controls, self.p.yob_window)

    @cached_property
    def sampled(self) -> DataFrame:
        return cohort.sample_controls(self.pairs, self.p.controls_per_case, self.p.seed)

    @cached_property
    def cohort(self) -> DataFrame:
        """The cohort table (subject_id, is_case), written, then logged for this study."""
        built = cohort.assemble_cohort(self.cases, self.sampled)
        sinks.write_events(built, self.ws.cohort)
        table = self.spark.read.parquet(self.ws.cohort)
        cohort.write_subject_log(table, self.log_path, self.p.study)
        return table

    def cohort_counts(self) -> DataFrame:
        return cohort.cohort_counts(self.cases, self.controls, self.pairs, self.sampled, self.cohort)

    # -------------------------------------------------------------- subjects
    @cached_property
    def enriched(self) -> DataFrame:
        """subject_id, is_case, e_pracid, gender, yob, cancerdate, site."""
        dates = self.cases.select("subject_id", "cancerdate")
        if self.mode == "registry":  # the date that made them a case, not an earlier diagnosis
            diagnosis = dates.withColumn("site", F.lit(self.p.registry_site))
        else:
            diagnosis = subjects.study_diagnosis(self.tables.registry, dates, self.p.registry_site)
        return subjects.enrich_subjects(self.cohort, self.pool, diagnosis)

    @cached_property
    def subjects(self) -> DataFrame:
        """The subject table, written and read back."""
        t = self.tables
        enriched = self.enriched
        with_region = subjects.attach_region(enriched, t.practice)
        attrs = subjects.case_file_attributes(self.case_list).select("subject_id", "imd", "smokingstatus")
        ethnicity = subjects.resolve_ethnicity(
            enriched, self.case_list, t.hes_patient, t.read("observation"), t.read("ethnicity_code")
        ).select("subject_id", "ethnicity")
        split = subjects.stratified_split(self.cohort, self.p.seed, self.p.holdout_fraction_denominator).select(
            "subject_id", "split"
        )
        table = (
            with_region.join(attrs, "subject_id", "left")
            .join(ethnicity, "subject_id", "left")
            .join(split, "subject_id", "left")
            .select(
                "subject_id", "is_case", "cancerdate", "site", "e_pracid", "region", "gender", "yob",
                "ethnicity", "imd", "smokingstatus", "split",
            )
        )
        sinks.write_events(table, self.ws.subjects)
        return self.spark.read.parquet(self.ws.subjects)

    # ---------------------------------------------------------------- events
    @cached_property
    def windows(self) -> DataFrame:
        last = events.last_record_dates(self.tables.read("observation"), self.subjects)
        windows = events.trajectory_window(
            self.subjects, last, self.p.case_history_years, self.p.control_history_years, self.p.control_gap_years
        )
        return self._materialize(windows, "windows")

    @cached_property
    def windowed_events(self) -> DataFrame:
        """Cohort observations inside each subject's window, written as Parquet."""
        parsed = events.parse_observations(self.tables.read("observation")).select(*events.EVENT_COLS)
        kept = events.extract_window_events(parsed, self.windows)
        sinks.write_events(kept, self.ws.windowed_events)
        return self.spark.read.parquet(self.ws.windowed_events)

    @cached_property
    def sorted_events(self) -> DataFrame:
        """Windowed events plus births, numbered per subject; files of bounded size."""
        births = events.birth_events(self.subjects)
        both = self.windowed_events.select(*events.EVENT_COLS).unionByName(births)
        ordered = events.order_events(both)
        sinks.write_bounded(ordered, self.ws.sorted_events, self.p.sorted_file_rows)
        return self.spark.read.parquet(self.ws.sorted_events)

    # ------------------------------------------------------- mapping stages
    @cached_property
    def has_codelist(self) -> bool:
        """False if there is no code list and the study tags its events instead; otherwise that is an error."""
        try:
            self.tables.read("codelist")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND" or not self.p.tag_without_codelist:
                raise
            return False
        return True

    @cached_property
    def code_tiers(self) -> DataFrame:
        """The resolved tier lookup (one row per mappable raw code), written once per run."""
        tiers = codes.resolve_code_tiers(self.tables.codelist, self.tables.medical_dictionary, self.p.lab_terms)
        return self._materialize(tiers, "code_tiers")

    @cached_property
    def mapped(self) -> DataFrame:
        """Non-birth sorted events mapped through the tiers (with ``tier``)."""
        src = self.sorted_events.filter(~F.col("code").eqNullSafe(F.lit(BIRTH_CODE))).select(*events.EVENT_COLS)
        if not self.has_codelist:
            return codes.tag_unmapped(src)
        return codes.apply_code_tiers(src, self.code_tiers, raw_source("code"), self.p.excluded_read_prefixes)

    @cached_property
    def births(self) -> DataFrame:
        return self.sorted_events.filter(F.col("code") == F.lit(BIRTH_CODE)).select(*events.EVENT_COLS)

    @cached_property
    def masked(self) -> DataFrame:
        combined = self.births.unionByName(self.mapped.select(*events.EVENT_COLS))
        return dedupe.mask_lifestyle_values(combined, self.p.lifestyle_terms)

    @cached_property
    def lifestyle_deduped(self) -> DataFrame:
        return dedupe.dedupe_lifestyle(self.masked, self.p.lifestyle_terms)

    @cached_property
    def outcomes(self) -> DataFrame:
        return events.outcome_events(self.subjects, self.p.outcome_code)

    @cached_property
    def same_day_deduped(self) -> DataFrame:
        both = self.lifestyle_deduped.unionByName(self.outcomes.select(*events.EVENT_COLS))
        return dedupe.dedupe_same_day(both)

    @cached_property
    def shards(self) -> DataFrame:
        """subject_id, split (published name), shard: whole subjects, ``shard_size`` per shard.

        Every subject has events, as each has a birth.
        """
        everyone = self.subjects.select("subject_id")
        return self._materialize(assign_shards(self.subjects, everyone, self.p.shard_size), "shards")

    @cached_property
    def deduped_events(self) -> DataFrame:
        """Same-day de-duplicated events, written once."""
        return self._materialize(self.same_day_deduped, "deduped_events")

    @cached_property
    def sharded_events(self) -> DataFrame:
        """The events to publish with their subject's split and shard, not yet numbered."""
        return self.deduped_events.join(self.shards, "subject_id", "inner")

    @cached_property
    def streams(self) -> DataFrame:
        """Published event streams under split=/shard=, read back."""
        sinks.write_subject_shards(stream_rows(self.sharded_events), self.ws.streams)
        return sinks.read_subject_shards(self.spark, self.ws.streams).select(*STREAM_COLS)

    # --------------------------------------------------------------- cleaning
    @cached_property
    def profile(self) -> DataFrame:
        built = self._materialize(cleaning.profile_measurements(self.streams), "profile")
        prof = built.orderBy("identifier", F.desc("count"), "numunitid")
        sinks.write_table_csv(prof, self.ws.profile)
        return prof

    @cached_property
    def template(self) -> DataFrame:
        tmpl = cleaning.rules_template(self.profile, self.rules, self.p.template_terms)
        sinks.write_table_csv(tmpl, self.ws.template)
        return tmpl

    @cached_property
    def rules(self) -> DataFrame:
        return self.tables.read("cleaning_rule")

    @cached_property
    def measurement_stats(self) -> DataFrame:
        return self._materialize(cleaning.measurement_stats(self.streams, self.p.outlier_sigmas), "measurement_stats")

    @cached_property
    def cleaned(self) -> DataFrame:
        """Cleaned streams, renumbered per subject, under split=/shard=, read back."""
        return write_cleaned(self.streams, self.rules, self.measurement_stats, self.ws.cleaned_streams)


def stream_rows(sharded: DataFrame) -> DataFrame:
    """Numbered events in the form in which they are published."""
    return events.order_in_shards(sharded).select(
        "subject_id",
        F.col("time").cast("timestamp_ntz").alias("time"),
        "code",
        F.col("numeric_value").cast("float").alias("numeric_value"),
        F.lit(None).cast("string").alias("text_value"),
        "numunitid",
        "split",
        "shard",
        "seq",
    )


def write_cleaned(streams: DataFrame, rules: DataFrame, stats: DataFrame, path: str) -> DataFrame:
    """Clean published streams, renumber each subject's events, write shards to ``path`` and read them back."""
    kept = cleaning.clean_events(streams, rules, stats)
    renumbered = events.order_in_shards(kept.drop("seq"))
    out = renumbered.select(
        "subject_id", "time", "code", F.col("numeric_value").cast("float").alias("numeric_value"),
        "text_value", "split", "shard", "seq",
    )
    sinks.write_subject_shards(out, path)
    return sinks.read_subject_shards(streams.sparkSession, path).select(*CLEAN_COLS)


def reclean(spark: SparkSession, streams_path: str, sheet_path: str, workspace: Workspace,
            params: StudyParams | None = None) -> DataFrame:
    """Clean saved event streams with the rules sheet that a person filled in.

    Only the saved streams and the sheet are read. The sheet is the CSV template with its rule
    columns completed; lines left blank give no rule. A missing sheet is an error.
    """
    p = params or StudyParams()
    rules = read_lookup_csv(spark, sheet_path, SCHEMAS["cleaning_rule"])
    streams = sinks.read_subject_shards(spark, streams_path)
    stats_path = workspace.path("measurement_stats")
    sinks.write_events(cleaning.measurement_stats(streams, p.outlier_sigmas), stats_path)
    return write_cleaned(streams, rules, spark.read.parquet(stats_path), workspace.cleaned_streams)


#: Ranges of subject ids that are numbered in parallel.
SHARD_BUCKETS = 4_000


def assign_shards(subject_table: DataFrame, with_events: DataFrame, shard_size: int) -> DataFrame:
    """Cut each split's subjects that have events into shards of ``shard_size`` by subject_id.

    Only train, val and test subjects are sharded; splits take their published names.
    Columns: subject_id, split, shard.
    """
    s = subject_table.filter(F.col("split").isin(*SPLIT_PUBLISHED_NAMES)).select("subject_id", "split")
    s = s.join(with_events, "subject_id", "left_semi")
    low, high = s.agg(F.min("subject_id"), F.max("subject_id")).first()
    width = max(1, ((high or 0) - (low or 0)) // SHARD_BUCKETS + 1)
    bucket = F.floor((F.col("subject_id") - F.lit(low or 0)) / F.lit(width))
    ranked = position_in_large_group(s, "split", bucket, [F.col("subject_id")], "_pos")
    return ranked.select(
        "subject_id",
        published_split("split").alias("split"),
        F.floor((F.col("_pos") - 1) / F.lit(shard_size)).cast("int").alias("shard"),
    )
