"""Default parameters of the jobs. Every one of them is an argument somewhere."""

# Hub airports the cleaning job keeps (origin and destination must both be listed).
HUB_AIRPORTS = ("ATL", "BOS", "DEN", "EWR", "IAH", "LGA", "MIA", "ORD", "SFO")

# Carriers the cleaning job keeps.
CARRIERS = ("AA", "UA", "DL", "WN")

# A departure this many minutes late or more is in the delayed class.
DELAY_THRESHOLD = 40.0

# Bucket boundaries of the delay class: [0, 40) is 0.0, [40, inf] is 1.0.
DELAY_SPLITS = (0.0, DELAY_THRESHOLD, float("inf"))

# Down-sampling of on-time flights before training, and its seed.
ON_TIME_FRACTION = 0.29
SAMPLE_SEED = 36

# Categorical model inputs, and the order of the feature vector.
CATEGORICAL_COLUMNS = ("carrier", "origin", "dest", "dofW")
FEATURE_BLOCKS = ("carrierEnc", "destEnc", "originEnc", "dofWEnc")
NUMERIC_FEATURES = ("crsdephour", "crselapsedtime", "crsarrtime", "crsdeptime", "dist")

# Tree search space and cross-validation.
MAX_DEPTHS = (4, 5, 6)
NUM_FOLDS = 3
MAX_BINS = 7000

# Micro-batch interval of the streaming jobs.
STREAM_TRIGGER = "2 seconds"

# Most topic files one micro-batch takes, so a backlog is worked off in
# bounded batches rather than in one huge first batch.
MAX_FILES_PER_TRIGGER = 1000

# Topic names of the message flow.
FLIGHTS_TOPIC = "ontime.flights"
SCORED_TOPIC = "ontime.scored"
