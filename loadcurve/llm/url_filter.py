"""URL filter: many wildcard rules tested at once by a bit-parallel automaton.

All rules are laid side by side in a few 64-bit words, one bit for each
character. One step per character of the URL shifts the whole state and masks
it with what that character allows (Shift-And), for a block of URLs at a time. In a
rule ``*`` stands for any characters without a slash and ``**`` for any
characters at all; everything else stands for itself. A rule must fit from the first
character on, and to the last unless it ends in ``**``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that mark a host for gambling, pills, adult content, advertising or spam when they stand alone in
# its name, between dots, hyphens and digits: many are part of harmless words (Essex, hookups of caravans).
HOST_WORDS = (
    *("baccarat", "betting", "blackjack", "bookie", "bookies", "bookmaker", "bookmakers", "gambling", "sportsbetting", "togel"),
    *("cialis", "kamagra", "levitra", "phentermine", "tramadol", "xanax"),
    *("camgirl", "camgirls", "erotica", "hentai", "milf", "nsfw", "porn", "sexcam", "sexcams", "xxx"),
    *("ads", "adclick", "adclicks", "adtrack", "adtracker", "adtracking", "clickbait", "popunder", "popunders"),
    *("keygen", "keygens", "linkfarm", "spammer", "spammers", "warez"),
)
# Parts of no harmless word: they mark a host wherever they stand, also in names run together.
HOST_PARTS = ("adserv", "casino", "cheappills", "doubleclick", "freebets", "freeporn", "onlinebet", "onlinepoker", "pornhub", "porno", "porntube", "sportsbook", "viagra")
HOST_GLOBS = (*(f"*.{word}.**" for word in HOST_WORDS), *(f"*{part}**" for part in HOST_PARTS))

# Words that harmless hosts have too (adult education, a pill museum): they count with a second one, or with a lure.
DOUBTFUL_WORDS = (
    *("bet", "bets", "bingo", "gamble", "jackpot", "jackpots", "poker", "roulette", "slots", "wager", "wagers"),
    *("ambien", "meds", "pill", "pills", "steroids", "valium"),
    *("adult", "erotic", "escort", "escorts", "fetish", "hookup", "hookups", "nude", "nudes", "sex", "sexy"),
    *("advert", "adverts", "payday", "spam"),
)
# Words that such hosts advertise with; 0 stands for any number.
LURES = (
    *("0", "best", "bonus", "buy", "cam", "cams", "cash", "cheap", "click", "clicks", "dating", "deal", "deals", "discount", "farm"),
    *("free", "girls", "hot", "loan", "loans", "now", "online", "play", "track", "tracker", "tracking", "tube", "vip", "win", "x"),
)
DOUBTFUL_GLOBS = tuple(f"*.{word}.**" for word in DOUBTFUL_WORDS)
LURE_GLOBS = tuple(f"*.{word}.**" for word in LURES)

# Rules for pages without prose of their own. A word of the path has to end there, or at a slash or dot (not /cartography).
PATH_WORDS = ("login", "signin", "signup", "cart", "checkout")
DEFAULT_GLOBS = (
    *(f"**/{word}{end}" for word in PATH_WORDS for end in ("", "/**", ".**")),
    "**/wp-admin/**",
    "**/cgi-bin/**",
    "**.jpg",
    "**.png",
    "**.gif",
    "**.css",
    "**.js",
    "**.zip",
    "**.exe",
)


@dataclass(frozen=True)
class SiteRule:
    """``verdict`` for a host with its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


class Globs:
    """The masks of a list of wildcard rules.

    Bit i of the state is set when the text read so far fits the rule up to its
    i-th place; a wildcard keeps the bit before it set while the characters
    read are ones that it may stand for.
    """

    def __init__(self, globs: list[str]):
        places: list[str | None] = []
        first, last, stay, stay_in_part = [], [], [], []
        for glob in globs:
            first.append(len(places))
            places.append(None)
            parts = glob.replace("**", "\0").replace("*", "\1")
            for c in parts:
                if c == "\0":
                    stay.append(len(places) - 1)
                elif c == "\1":
                    stay_in_part.append(len(places) - 1)
                else:
                    places.append(c)
            last.append(len(places) - 1)
        self.words = (len(places) + 63) // 64
        self.first, self.stay, self.stay_in_part = (self._mask(x) for x in (first, stay, stay_in_part))
        self.last = last
        at: dict[str, list[int]] = {}
        for i, c in enumerate(places):
            if c is not None:
                at.setdefault(c, []).append(i)
        self.letters = np.array(sorted(map(ord, at)), np.uint32)
        self.allowed = np.stack([*(self._mask(at[chr(c)]) for c in self.letters), self._mask([])])

    def _mask(self, bits: list[int]) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        for i in bits:
            mask[i // 64] |= np.uint64(1 << i % 64)
        return mask

    def fits(self, texts: list[str]) -> np.ndarray:
        """A row for each text and a column for each rule: whether the rule fits the text."""
        points = [np.frombuffer(t.encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
        lengths = np.array([len(p) for p in points])
        order = np.argsort(-lengths, kind="stable")
        starts = np.concatenate(([0], np.cumsum(lengths)))[:-1][order]
        flat = np.concatenate([*points, np.zeros(1, np.uint32)])
        code = np.minimum(np.searchsorted(self.letters, flat), len(self.letters) - 1)
        code = np.where(self.letters[code] == flat, code, len(self.letters)) if len(self.letters) else np.zeros(len(flat), int)
        slash = flat == ord("/")
        state = np.repeat(self.first[None], len(texts), axis=0)
        shorter = -lengths[order]
        for step in range(int(lengths.max(initial=0))):
            n = int(np.searchsorted(shorter, -step))  # texts that have this character
            now, at = state[:n], starts[:n] + step
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            held = np.where(slash[at][:, None], self.stay, self.stay | self.stay_in_part)
            state[:n] = (moved & self.allowed[code[at]]) | (now & held)
        out = np.empty((len(texts), len(self.last)), bool)
        for k, bit in enumerate(self.last):
            out[order, k] = state[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1)
        return out


def host_of(url: str | Column) -> Column:
    """The host, A-Z in lower case: what follows the first ``://``, up to ``/``, ``?``, ``#`` or the end; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str | Column) -> Column:
    """The path: what follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def words_of(host: str | Column) -> Column:
    """The host without its port, in lower case with a dot before, between and after its runs of letters; a number reads as 0."""
    name = F.regexp_replace(F.lower(host), r":\d*$", "")
    numbered = F.regexp_replace(F.concat(F.lit("."), name, F.lit(".")), r"\p{N}+", ".0.")
    return F.regexp_replace(numbered, r"[^\p{L}0]+", ".")


def with_verdicts(
    pages: DataFrame,
    rules: list[SiteRule],
    globs: tuple[str, ...] = DEFAULT_GLOBS,
    url_col: str = "url",
    host_globs: tuple[str, ...] = HOST_GLOBS,
    doubtful_globs: tuple[str, ...] = DOUBTFUL_GLOBS,
    lure_globs: tuple[str, ...] = LURE_GLOBS,
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for every URL.

    The longest site rule that fits decides, and names itself in ``rule``. Where none
    fits, a URL is blocked if one of ``globs`` fits it, in any case of letters and with percent escapes read, or one of
    ``host_globs`` the words of its host (``words_of``), or one of ``doubtful_globs`` together with another of them or of
    ``lure_globs``; else it is allowed. Its rule is then null.
    A null URL or one without ``://`` has an empty host and path and is allowed. Columns of ``pages`` with the names of the new ones are replaced.
    """
    ranked = sorted(rules, key=lambda r: (-len(r.name), r.name))
    sites, general = Globs([r.glob for r in ranked]), Globs([g.lower() for g in globs])
    hosts, n_sure, n_doubtful = Globs([*host_globs, *doubtful_globs, *lure_globs]), len(host_globs), len(doubtful_globs)
    # Row len(ranked) and the one after it are the verdicts without a site rule.
    names = np.array([r.name for r in ranked] + [None, None], object)
    verdicts = np.array([r.verdict for r in ranked] + ["block", "allow"], object)

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for host, path, words in batches:
            # A dot before the host lets one rule fit the host and its subdomains.
            urls = "." + host + path
            signs = hosts.fits(words.tolist())
            doubtful = signs[:, n_sure : n_sure + n_doubtful].any(axis=1) & (signs[:, n_sure:].sum(axis=1) > 1)
            pages_only = general.fits([unquote(u).lower() for u in urls])
            blocked = pages_only.any(axis=1) | signs[:, :n_sure].any(axis=1) | doubtful
            fits = np.column_stack([sites.fits(urls.tolist()), blocked, np.ones(len(host), bool)])
            first = fits.argmax(axis=1)
            yield pd.DataFrame({"rule": names[first], "verdict": verdicts[first]})

    out = pages.withColumns({"host": host_of(url_col), "path": path_of(url_col)})
    out = out.withColumn("judged", judge("host", "path", words_of("host")))
    return out.withColumns({"rule": F.col("judged.rule"), "verdict": F.col("judged.verdict")}).drop("judged")
