"""Clinical constants: variable groups and plausible value ranges."""

# The two hospitals compared in reports.
HOSPITALS = ("A", "B")

# Maps each panel column to its header name in the patient files.
HEADER_NAMES = {
    "hr": "HR",
    "o2sat": "O2Sat",
    "temperature": "Temp",
    "sbp": "SBP",
    "mbp": "MAP",
    "dbp": "DBP",
    "resp": "Resp",
    "etco2": "EtCO2",
    "base_excess": "BaseExcess",
    "hco3": "HCO3",
    "fio2": "FiO2",
    "ph": "pH",
    "paco2": "PaCO2",
    "sao2": "SaO2",
    "ast": "AST",
    "bun": "BUN",
    "alkalinephos": "Alkalinephos",
    "calcium": "Calcium",
    "chloride": "Chloride",
    "creatinine": "Creatinine",
    "bilirubin_direct": "Bilirubin_direct",
    "glucose": "Glucose",
    "lactate": "Lactate",
    "magnesium": "Magnesium",
    "phosphate": "Phosphate",
    "potassium": "Potassium",
    "bilirubin_total": "Bilirubin_total",
    "troponin_i": "TroponinI",
    "hct": "Hct",
    "hgb": "Hgb",
    "ptt": "PTT",
    "wbc": "WBC",
    "fibrinogen": "Fibrinogen",
    "platelets": "Platelets",
    "age": "Age",
    "gender": "Gender",
    "unit1": "Unit1",
    "unit2": "Unit2",
    "hosp_adm_time": "HospAdmTime",
    "iculos": "ICULOS",
    "sepsis_label": "SepsisLabel",
}

# Variables excluded from modelling: too sparse, redundant, or specific to one hospital's practice.
EXCLUDED = (
    "etco2",
    "hco3",
    "sao2",
    "ast",
    "alkalinephos",
    "bilirubin_direct",
    "troponin_i",
    "hgb",
    "ptt",
    "fibrinogen",
    "unit1",
    "unit2",
)

# Variables that are always recorded, so a missing value is an error and must not be imputed.
NEVER_IMPUTED = ("age", "gender", "iculos")

# Vital signs with rolling mean and hourly difference features.
TREND_VITALS = ("hr", "o2sat", "temperature", "sbp", "mbp", "resp")

# The fraction of inspired oxygen ranges from room air to pure oxygen.
FIO2_RANGE = (0.21, 1.0)

# Clipping bounds (min, max) for laboratory values; None means unbounded.
CAPS = {
    "base_excess": (-32, 45),
    "calcium": (None, 20),
    "creatinine": (None, 20),
    "glucose": (None, 800),
    "phosphate": (None, 18),
}

# Physiologically plausible (min, max) ranges. Used for reporting only, never enforced.
PLAUSIBLE_RANGES = {
    "hr": (20, 250),
    "o2sat": (50, 100),
    "temperature": (30, 45),
    "sbp": (40, 300),
    "mbp": (20, 250),
    "dbp": (20, 200),
    "resp": (1, 80),
    "lactate": (0, 30),
    "creatinine": (0, 20),
    "wbc": (0, 150),
    "platelets": (0, 1500),
    "age": (0, 120),
}

# Variables covered in detail by exploratory reports.
KEY_VARIABLES = (*TREND_VITALS, "lactate", "creatinine", "wbc", "platelets", "age")

# Variables compared across hospitals and outcomes.
COHORT_VARIABLES = tuple(name for name in KEY_VARIABLES if name != "sbp")

# Variables shown in box plots by label.
LABEL_BOX_VARIABLES = ("hr", "o2sat", "mbp", "resp", "lactate", "wbc")

# Variables shown alongside each prediction in error analysis.
CASE_VARIABLES = (
    *TREND_VITALS,
    "lactate",
    "wbc",
    "creatinine",
    "platelets",
    "age",
    "iculos",
)

# Nominal variables, excluded from rank correlation.
CATEGORICAL = ("gender", "unit1", "unit2")

# Variable pairs that measure closely related quantities.
RELATED_PAIRS = (
    ("sbp", "dbp"),
    ("sbp", "mbp"),
    ("dbp", "mbp"),
    ("hgb", "hct"),
    ("bilirubin_direct", "bilirubin_total"),
)

# Inclusive upper bound, in hours, of each ICU stay phase; the final phase is unbounded.
STAY_PHASE_ENDS = (12, 24, 48, 72, 120)

# An administrative feature that may reflect the hospital more than the patient's condition.
ADMINISTRATIVE_FEATURES = ("hosp_adm_time",)
