"""Size limits that bound task and broadcast memory. They affect speed and memory use, never results."""

# Bytes of text a task tokenizes at a time. A single longer text is processed whole.
CHUNK_BYTES = 4 << 20

# Target number of packed records per bucket.
BUCKET_RECORDS = 1_000_000

# Small inputs are split into more buckets to increase parallelism, down to this minimum bucket size.
SMALL_BUCKET_RECORDS = 20_000

# Maximum rows in a broadcast table of document ids plus one or two numeric columns, checked with a count first.
BROADCAST_ROWS = 1_000_000

# A tile compares two blocks. Each block holds about this many sets or shingles, whichever limit is reached first.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 500_000

# Equivalent block limits for vectors and their components.
BLOCK_VECTORS = 2048
BLOCK_COMPONENTS = 2_000_000

# Approximate number of candidates a task holds in memory. Larger inputs are processed in batches.
MAX_CANDIDATE_PAIRS = 500_000

# Approximate bytes of text per broadcast block of search phrases. Each block takes one pass over the index.
PHRASE_BLOCK_BYTES = 16 << 20

# Groups with at most this many rows are never split across tasks, even if they exceed the average rows per task.
SMALL_GROUP = 256
