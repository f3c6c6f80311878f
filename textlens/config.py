"""Constants that define the analyses: token pattern, word lists and topic lists.

All of them are defaults; every operator takes its word list or mapping as a parameter.
"""

# Word tokens: maximal runs of letters, marks, digits and underscores, optionally joined
# by an apostrophe (straight or curly) or a full stop, applied to lower-cased text.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}_]+(?:['’.][\p{L}\p{M}\p{N}_]+)*"

# A token counts as a word only if it contains an ASCII letter ("20s" stays, "10" goes).
WORD_PATTERN = "[a-z]"

# Absolutist words (Al-Mosaiwi and Johnstone, 2018), in alphabetical order.
ABSOLUTIST_WORDS = (
    "absolutely", "all", "always", "complete", "completely", "constant", "constantly",
    "definitely", "entire", "entirely", "ever", "every", "everyone", "everything",
    "full", "must", "never", "nothing", "totally", "whole",
)

# Filler words dropped from question tokens in the all-questions cleaning profile.
ALL_QUESTIONS_FILLERS = ("feel", "feeling", "feelings", "i'm", "time")

# Filler words dropped in the selected-questions profile (only the straight-apostrophe form).
SELECTED_QUESTIONS_FILLERS = ("i'm",)

# Whole-token rewrites applied after cleaning, so the lexicon lookup sees the new word.
WORD_REWRITES = {"depressed": "depression", "relationships": "relationship"}

# The four topics with the most questions, used for the labelled analyses.
MAIN_TOPICS = ("anxiety", "depression", "intimacy", "relationships")

# Two-class labels: similar topics merged; other topics keep their name.
MERGED_LABELS = {
    "depression": "anxiety+depression",
    "anxiety": "anxiety+depression",
    "relationships": "relationships",
    "intimacy": "relationships",
}

# Emotion categories scored per question; the first four form the six-feature profile.
PROFILE_EMOTIONS = ("anger", "fear", "sadness", "disgust")
LABELLED_EMOTIONS = ("anger", "fear", "sadness", "disgust", "joy", "trust")
# Every category of the emotion lexicon, for profiles of answer wording.
ALL_EMOTIONS = ("anger", "fear", "sadness", "disgust", "joy", "trust", "anticipation", "surprise",
                "positive", "negative")

# Feature names of the six-feature profile and of the eight-feature labelled table.
PROFILE_FEATURES = (
    "sentiment_score", "anger_coef", "fear_coef", "sad_coef", "disgust_coef", "abs_coef",
)
LABELLED_FEATURES = (
    "anger_coef", "fear_coef", "sad_coef", "disgust_coef", "joy_coef", "trust_coef",
    "sentiment_score", "abs_coef",
)

# Column name of each emotion's coefficient.
EMOTION_COEF = {
    "anger": "anger_coef", "fear": "fear_coef", "sadness": "sad_coef",
    "disgust": "disgust_coef", "joy": "joy_coef", "trust": "trust_coef",
}

# Characters of therapistInfo that identify a therapist.
THERAPIST_KEY_LENGTH = 20

# Seed used by the forests and topic models.
DEFAULT_SEED = 123
