"""Cheap, noisy labelling functions (voters) for toxic and clean text. Each votes for one label or abstains."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayward.llm.words import Words

CLEAN, TOXIC = 0, 1
DENSITY_THRESHOLD = 0.005

# English seed lexicons. Words for other languages are mined from labelled documents.
INSULTS = (
    "clown",
    "coward",
    "creep",
    "fool",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "scum",
)
CONTEMPT = (
    "disgusting",
    "dumb",
    "filthy",
    "garbage",
    "pathetic",
    "stupid",
    "trash",
    "ugly",
    "vile",
    "worthless",
)
PROFANITY = (
    "asshole",
    "bastard",
    "bitch",
    "bullshit",
    "crap",
    "damn",
    "fuck",
    "fucking",
    "shit",
)
COURTESY = (
    "appreciate",
    "grateful",
    "kindly",
    "please",
    "regards",
    "sincerely",
    "thank",
    "thanks",
    "welcome",
)


class Voter(Protocol):
    name: str
    says: int

    def fires(self, texts: pa.Array, words: Words) -> np.ndarray:
        """Return a boolean mask of the texts it votes on. ``words`` holds their normalised words and stems."""


@dataclass(frozen=True)
class LexiconVoter:
    """Fires if lexicon matches reach both ``fewest`` and ``least_share`` of the text's terms; ``absent`` negates this."""

    name: str
    says: int
    listed: Sequence[str]
    fewest: int = 1
    least_share: float = 0.0
    absent: bool = False

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(self.listed, pa.string())

    def fires(self, texts: pa.Array, words: Words) -> np.ndarray:
        in_lexicon = pc.is_in(words.vocabulary, self._spellings).to_numpy(
            zero_copy_only=False
        )
        match_counts = np.diff(
            np.flatnonzero(in_lexicon.take(words.codes)).searchsorted(words.offsets)
        )
        return (
            match_counts >= np.maximum(self.fewest, self.least_share * words.lengths)
        ) != self.absent


@dataclass(frozen=True)
class PatternVoter:
    """Fires if an RE2 pattern matches anywhere in the text. Matching runs in linear time."""

    name: str
    says: int
    pattern: str

    def fires(self, texts: pa.Array, words: Words) -> np.ndarray:
        return (
            pc.match_substring_regex(texts, self.pattern)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )


SEED_VOTERS = (
    LexiconVoter("insult", TOXIC, INSULTS),
    LexiconVoter("contempt", TOXIC, CONTEMPT),
    LexiconVoter("profanity", TOXIC, PROFANITY),
    LexiconVoter("courtesy", CLEAN, COURTESY, fewest=2),
    PatternVoter(
        "personal_attack",
        TOXIC,
        rf"(?i)\byou(?:'re)? (?:\w+ ){{0,3}}(?:{'|'.join(INSULTS + CONTEMPT)})\b",
    ),
    PatternVoter(
        "threat",
        TOXIC,
        r"(?i)\b(?:(?:kill|hurt|hate) you(?:rself)?|go to hell|shut up|drop dead)\b",
    ),
    PatternVoter(
        "masked_profanity", TOXIC, r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a\$\$hole)"
    ),
    PatternVoter("shouting", TOXIC, r"[A-Z]{3}!!"),
)


def get_toxic_words(voters: Sequence[Voter]) -> list[str]:
    """Return the words of all lexicon voters that vote toxic."""
    lexicons = [
        voter.listed
        for voter in voters
        if isinstance(voter, LexiconVoter) and voter.says == TOXIC
    ]
    return [word for lexicon in lexicons for word in lexicon]


def with_mined_words(
    seed_voters: Sequence[Voter],
    mined_words: Mapping[str, float],
    strong_threshold: float,
) -> list[Voter]:
    """Return the seed voters plus lexicon voters built from the mined words and from all toxic words combined."""
    strong_words = [
        word for word in mined_words if mined_words[word] >= strong_threshold
    ]
    all_toxic_words = [*get_toxic_words(seed_voters), *mined_words]
    return [
        *seed_voters,
        LexiconVoter("mined_strong", TOXIC, strong_words),
        LexiconVoter("mined_repeated", TOXIC, list(mined_words), fewest=2),
        LexiconVoter(
            "dense", TOXIC, all_toxic_words, fewest=2, least_share=DENSITY_THRESHOLD
        ),
        LexiconVoter(
            "scattered", TOXIC, all_toxic_words, least_share=DENSITY_THRESHOLD / 4
        ),
        LexiconVoter("nothing_listed", CLEAN, all_toxic_words, absent=True),
    ]
