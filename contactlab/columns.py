"""Column names and fixed parameters of the contact data.

The names below must match the exported files exactly, so they are stated
once here and imported everywhere else.
"""

from __future__ import annotations

# The six features of the class extract, in file order.
FEATURES = [
    "PSSM_r2_minus1_V",
    "AA_freq_global_F",
    "PSSM_r2_3_R",
    "PSSM_r1_0_Q",
    "PSSM_r1_minus1_H",
    "PSSM_central_1_I",
]

# The class column of the class extract.
CLASS = "Class"

# The score jobs predict this feature from the other five.
SCORE_TARGET = "PSSM_central_1_I"
SCORE_FEATURES = FEATURES[:5]

# Seven-column class file, in file order.
CLASS_FILE_COLUMNS = FEATURES + [CLASS]

# Zero-based positions of the class-file columns in the 632-column wide export.
WIDE_POSITIONS = {
    "PSSM_r2_minus1_V": 430,
    "AA_freq_global_F": 164,
    "PSSM_r2_3_R": 492,
    "PSSM_r1_0_Q": 256,
    "PSSM_r1_minus1_H": 239,
    "PSSM_central_1_I": 600,
    "Class": 631,
}

# Columns that locate a pair of residues in a chain.
PAIR_KEY = ["protein_id", "res_i", "res_j"]

# Stratified downsampling of the score target: values kept whole, values
# sampled at SAMPLED_FRACTION (-9 to 7 inclusive); every other value is dropped.
WHOLE_KEPT_TARGETS = [-15, -13, -12, -11, -10, 8, 9]
SAMPLED_TARGETS = list(range(-9, 8))
SAMPLED_FRACTION = 0.1

# Binary label of the score target: values at or below this give 0.
BINARY_THRESHOLD = -5

# Lower edges of score bands 1..5; band 0 lies below the first edge.
BAND_EDGES = [-10, -6, -2, 2, 6]

# Preset model parameters.
LOGISTIC_MAX_ITER = 10
LOGISTIC_REG_PARAM = 0.3
LOGISTIC_ELASTIC_NET = 0.8
NB_SMOOTHING_CLASS = 1.3
NB_SMOOTHING_MULTICLASS = 1.0
FOREST_TREES = 10
FOREST_DEPTH = 5
FOREST_MAX_CATEGORIES = 6
DEFAULT_SEED = 13
TRAIN_FRACTION = 0.8
