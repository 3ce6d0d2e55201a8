"""Default parameters of the pipeline.

These are the settings a deployment normally overrides through keyword
arguments; they are kept in one place so that batch and streaming jobs agree.
"""

# Extractor: the feed collection that holds posts, the search keyword and the
# declared language a post must carry.
POST_COLLECTION = "app.bsky.feed.post"
KEYWORD = "nba"
LANGUAGE = "en"

# Processor: the delay of the event-time watermark on the scored stream.
WATERMARK_DELAY = "10 seconds"

# Scorer: the word that strengthens the next lexicon hit, its factor, the
# words that flip a hit, and their factor.
INTENSIFIER = "very"
INTENSIFIER_FACTOR = 1.3
NEGATORS = ("not", "no", "never")
NEGATOR_FACTOR = -0.5

# Labels: polarity above zero is Positive, exactly zero Neutral, else
# Negative; subjectivity at or above the threshold is Subjective.
POSITIVE, NEUTRAL, NEGATIVE = "Positive", "Neutral", "Negative"
SUBJECTIVE, OBJECTIVE = "Subjective", "Objective"
SUBJECTIVITY_THRESHOLD = 0.5

# Loader: series name of stored points.
MEASUREMENT = "feed_post"

# Loader: most messages taken per streaming micro-batch.
MAX_MESSAGES_PER_BATCH = 100

# Fixed processing time used when replaying the sample logs, so that reruns
# give identical event times for posts whose own time cannot be parsed.
REPLAY_CLOCK = "2027-01-01T00:00:00Z"

# Reference instant of the dashboard examples ("the hour before now").
DASHBOARD_NOW = "2026-12-26T00:00:00Z"

# Lexicons up to this many words are compiled into the scoring expression;
# larger ones are joined against exploded tokens instead.
INLINE_LEXICON_MAX_WORDS = 20_000

# Small dimension tables up to this many rows may be broadcast.
BROADCAST_MAX_ROWS = 1_000_000
