"""Size thresholds for choosing execution plans. They affect speed and memory use, never results."""

# Maximum rows in a group sorted by a single task, verified with a count first.
# The rows are narrow, so this is well below the size of a typical partition.
WINDOW_ROWS = 1_000_000

# Maximum rows in a narrow table to broadcast, verified with a count first.
BROADCAST_ROWS = 200_000

# Number of salt buckets per join key when the lookup side is too large to broadcast.
SALTS = 64

# Bins per pass of the median search. Each pass narrows the candidate range by roughly this factor.
MEDIAN_BINS = 4096

# Approximate ratio of a histogram bin's distance from the origin to its width.
HISTOGRAM_RESOLUTION = 32

# Rows per Parquet page in stored frequency tables. A page is the smallest unit that a range scan can read.
PAGE_ROWS = 2048

# Join keys that produce more rows than this are salted so that each task outputs roughly this many.
HOT_KEY_ROWS = 50_000

# Maximum number of tasks across which a sort can distribute duplicates of one row.
SORT_TURNS = 2048

# Size, in 64-bit words, of the bitmap used to prefilter rows when the key set is too large to broadcast.
SCREEN_WORDS = 1 << 20

# Number of key ranges compared before shuffling full rows. Ranges that match in both tables are skipped.
SCREEN_RANGES = 50_000

# Sample size for testing candidate keys. Only candidates that pass are validated against the full table.
TRIAL_ROWS = 20_000
