"""Column roles of the stratified depression study.

The generic operators know no column names; this module is the one place that does.
"""

from __future__ import annotations

# Record keys and delivery bookkeeping columns of the archived responses table.
RECORD_KEY = "resp_id"
BOOKKEEPING = ["cntry", "pais", "edition", "interview_ts", "received_at", "source_file"]

# The 19 analysis answers kept on load, in the order they are stored.
ANALYSIS = [
    "isced", "female", "multimorbidity", "multidisc", "childpr", "famfinpr", "praccom",
    "etnmin", "soccap", "alcfrq", "alternattr", "bmi", "cigday", "freshdiet", "income",
    "occhaz", "physact", "uemp3m2", "depression",
]

# Every answer column of the archive (isced .. wellbeing), in stored order.
ANSWERS = ANALYSIS + ["age2", "age6", "depressed", "eduyrs2", "happiness", "obesity", "srh",
                      "stflife_2", "vstdoc", "wellbeing"]

# Answers stored as doubles in the archive; the rest are integers.
DOUBLE_ANSWERS = {"bmi", "depression", "wellbeing"}

# Stratum keys: education, gender and multimorbidity.
STRATA = ["isced", "female", "multimorbidity"]
OUTCOME = "depression"

# Gender is stored as 0/1 without labels; its sorted values are named in this order.
GENDER = "female"
GENDER_LEVELS = ["Male", "Female"]

# Ordered factors of the cleaned survey, and how the feature recipe encodes predictors.
ORDERED = ["isced", "multidisc", "childpr", "famfinpr"]
ORDINAL_PREDICTORS = ["multidisc", "childpr", "famfinpr"]
NOMINAL_PREDICTORS = ["praccom", "alcfrq", "alternattr"]
PREDICTORS = [c for c in ANALYSIS if c not in STRATA and c != OUTCOME]

# Columns left out of the stratum-by-importance PCA.
PCA_EXCLUDED = ["soccap", "praccom_Yes", "etnmin", "multidisc"]

# Loadings at or below this magnitude are blanked in the loadings table.
LOADING_CUTOFF = 0.14

# Correlation threshold of the correlation network.
NETWORK_MIN_ABS_R = 0.2

# Fields of a delivery file, in header order.
DELIVERY_FIELDS = ["idno", "cntry", "inwdate"] + ANALYSIS + ["remark"]
