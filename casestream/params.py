"""Study parameters: every constant a study may want to change, with the usual defaults."""

from __future__ import annotations

from dataclasses import dataclass, field

# The 32 laboratory terms whose code-list hits are labelled LAB rather than MEDICAL.
LAB_TERMS: tuple[str, ...] = (
    "MVC", "CRP", "Hemoglobin", "TIBC", "HbA1c", "plasma_viscosity", "ESR", "GGT",
    "lymphocyte", "platelets", "AST", "ALP", "ferritin", "MCH", "calcium_serum",
    "neutrophils", "h_p_ylori", "glucose", "cholesterol_triglycerides", "bilirubin",
    "anti_ttg", "plasma_proteins", "BP", "amylase", "ALT", "urea_serum", "CA125",
    "creatinine_serum", "albumin_serum", "WCC", "creatinine_urine", "iron",
)

# Extra terms listed in the unit-rules template besides the lab terms.
TEMPLATE_EXTRA_TERMS: tuple[str, ...] = ("height", "weight", "bmi")

# Smoking and drinking terms: their values are blanked and only a subject's first event is kept.
LIFESTYLE_TERMS: tuple[str, ...] = (
    "Non-drinker", "Drinker - unspecified", "Drinker - within limits",
    "Drinker - excess/disorder", "current or ex-smoker", "current smoker", "ex-smoker",
    "nicotine or tobacco use", "non-smoker",
)

# Read-code prefixes that never roll up to a parent code ('^ES' is a literal prefix).
EXCLUDED_READ_PREFIXES: tuple[str, ...] = ("0", "9", "EMI", "^ES")

# Split names as stored in the subject table and as published in the shard layout.
SPLIT_PUBLISHED_NAMES: dict[str, str] = {"train": "train", "val": "tuning", "test": "held_out"}


@dataclass(frozen=True)
class StudyParams:
    """Parameters of one case-control study.

    ``study`` names the cancer type: the case-file flag column, the registry site, the
    subject-log partition and the outcome event ``MEDICAL//<study>_cancer//``.
    """

    study: str = "pancreas"
    site: str | None = None
    start_date: str = "2011-01-01"
    controls_per_case: int = 5
    yob_window: int = 3
    seed: int = 42
    case_history_years: int = 5
    control_history_years: int = 5
    control_gap_years: int = 1
    holdout_fraction_denominator: int = 5
    shard_size: int = 1000
    sorted_file_rows: int = 100_000
    outlier_sigmas: float = 3.0
    episode_buffer_days: int = 14
    default_duration_days: int = 60
    lab_terms: tuple[str, ...] = LAB_TERMS
    template_terms: tuple[str, ...] = field(default=LAB_TERMS + TEMPLATE_EXTRA_TERMS)
    lifestyle_terms: tuple[str, ...] = LIFESTYLE_TERMS
    excluded_read_prefixes: tuple[str, ...] = EXCLUDED_READ_PREFIXES
    #: Without a code list, keep the events under a code that says so instead of failing.
    tag_without_codelist: bool = False

    @property
    def registry_site(self) -> str:
        return self.site if self.site is not None else self.study

    @property
    def outcome_code(self) -> str:
        return f"MEDICAL//{self.study}_cancer//"
