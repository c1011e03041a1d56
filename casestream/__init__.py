"""Spark-native engine for matched case-control cohorts and per-subject event streams.

The package turns a primary-care style extract (patients, practices, a case file, a
cancer registry, observations, drug issues and coding lookups) into:

* a cohort of cases with matched, reproducibly sampled controls (``operators.cohort``),
* an enriched, stratified subject table (``operators.subjects``),
* windowed, code-mapped, de-duplicated and ordered event streams written as
  per-split shards (``operators.events``, ``operators.codes``, ``operators.dedupe``),
* measurement profiles, unit-rule templates and cleaned streams (``operators.cleaning``),
* drug-episode streams (``operators.episodes``) and diagnostic reports (``operators.reports``).

Every operator is a pure ``DataFrame -> DataFrame`` function; ``plans`` composes them
into the batch jobs and ``streaming`` holds the incremental observation ingest.
"""

from casestream.params import StudyParams

__all__ = ["StudyParams"]
