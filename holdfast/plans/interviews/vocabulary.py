"""Vocabulary for correcting and validating transcribed answers."""

from holdfast.functions.text import RewriteRule

CLOSING_QUESTION, NAME_QUESTION = "outro", "name"
COMPLETED_MARKER = "[Interview completed]"
NO_AUDIO_MARKER = "[No audio detected]"

# Maps each term to its speech-to-text variants. Order matters: "c o" is replaced before "c o o" can match.
_MISTRANSCRIPTIONS = {
    "CEO": [
        "io",
        "co",
        "seo",
        "seeo",
        "cio",
        "c e o",
        "c.e.o",
        "see o",
        "see oh",
        "c o",
        "eeo",
        "eo",
        "o",
        "see y'all",
        "see e o",
        "see ya",
        "see you",
        "sea oh",
    ],
    "CFO": ["seafo", "seafoo", "seaphone", "seefo", "c f o", "c.f.o", "sefo", "fo"],
    "COO": ["ku", "koo", "c.o.o"],
    "IPL": ["ipl"],
    "IPO": ["ipo", "i p o", "i.p.o"],
    "sales": ["sails"],
    "marketing": ["marketting"],
    "ops": ["opps"],
    "finance": ["finanse"],
    "engineering": ["engineering"],
    "technology": ["technology"],
}

# These variants are too short to treat as a job title unless they match the entire answer.
_WHOLE_ANSWER_VARIANTS = {"o", "fo"}

TERM_CORRECTIONS = [
    RewriteRule(variant, term, whole_text_only=variant in _WHOLE_ANSWER_VARIANTS)
    for term, variants in _MISTRANSCRIPTIONS.items()
    for variant in variants
]

# Text that the transcription model hallucinates on silent audio: its own prompt or a closing phrase.
PROMPT_ECHOES = ["use complete sentences"]
CLOSING_PHRASES = ["thank you", "thanks", "see you", "see ya", "see y'all", "goodbye"]

# Senior job titles, and common mistranscriptions of C-level titles.
SENIOR_TITLES = [
    "ceo",
    "cfo",
    "coo",
    "cto",
    "cmo",
    "president",
    "founder",
    "director",
    "manager",
    "vp",
    "chief",
    "owner",
    "partner",
    "head",
    "lead",
]
TITLE_VARIANTS = [
    "io",
    "co",
    "seo",
    "see o",
    "c e o",
    "c.e.o",
    "seeo",
    "cio",
    "fo",
    "sefo",
    "c f o",
    "c.f.o",
    "seafo",
    "seaphone",
    "ku",
    "coo",
    "c o o",
    "c.o.o",
    "koo",
]
