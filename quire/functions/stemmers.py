"""Porter (1980) and Snowball English (Porter2) stemmers, per word.

Written from the published algorithm descriptions.  These are the per-token
helpers behind the stemming jobs; Spark applies them to token arrays through
Arrow-batched pandas UDFs with a per-task memo, so each distinct word is
stemmed once per task and tokens are never shuffled for it.
"""

from __future__ import annotations

from functools import lru_cache

# ---------------------------------------------------------------- Porter (1980)


def _is_cons(w: str, i: int) -> bool:
    c = w[i]
    if c in "aeiou":
        return False
    if c == "y":
        return i == 0 or not _is_cons(w, i - 1)
    return True


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]."""
    m, i, n = 0, 0, len(stem)
    while i < n and _is_cons(stem, i):
        i += 1
    while i < n:
        while i < n and not _is_cons(stem, i):
            i += 1
        if i >= n:
            break
        while i < n and _is_cons(stem, i):
            i += 1
        m += 1
    return m


def _has_vowel(stem: str) -> bool:
    return any(not _is_cons(stem, i) for i in range(len(stem)))


def _double_cons(w: str) -> bool:
    return len(w) >= 2 and w[-1] == w[-2] and _is_cons(w, len(w) - 1)


def _cvc(w: str) -> bool:
    n = len(w)
    return (n >= 3 and _is_cons(w, n - 1) and not _is_cons(w, n - 2) and _is_cons(w, n - 3)
            and w[-1] not in "wxy")


def _replace_longest(w: str, rules, cond) -> str:
    """Apply the rule with the longest matching suffix if its stem satisfies ``cond``."""
    for suffix, repl in sorted(rules, key=lambda r: -len(r[0])):
        if w.endswith(suffix):
            stem = w[: len(w) - len(suffix)]
            return stem + repl if cond(stem, suffix) else w
    return w


_P_STEP2 = [("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
            ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
            ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
            ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"),
            ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble")]
_P_STEP3 = [("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
            ("ful", ""), ("ness", "")]
_P_STEP4 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
            "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize"]


@lru_cache(maxsize=200_000)
def porter_stem(word: str) -> str:
    """Porter (1980) stem; words of one or two letters are left alone."""
    w = word
    if len(w) <= 2:
        return w
    # Step 1a
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    # Step 1b
    extra = False
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    elif w.endswith("ed") and _has_vowel(w[:-2]):
        w, extra = w[:-2], True
    elif w.endswith("ing") and _has_vowel(w[:-3]):
        w, extra = w[:-3], True
    if extra:
        if w.endswith(("at", "bl", "iz")):
            w += "e"
        elif _double_cons(w) and w[-1] not in "lsz":
            w = w[:-1]
        elif _measure(w) == 1 and _cvc(w):
            w += "e"
    # Step 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    # Steps 2 and 3
    w = _replace_longest(w, _P_STEP2, lambda s, _x: _measure(s) > 0)
    w = _replace_longest(w, _P_STEP3, lambda s, _x: _measure(s) > 0)
    # Step 4
    def step4_ok(stem, suffix):
        if suffix == "ion":
            return _measure(stem) > 1 and stem.endswith(("s", "t"))
        return _measure(stem) > 1
    w = _replace_longest(w, [(s, "") for s in _P_STEP4], step4_ok)
    # Step 5a
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    # Step 5b
    if _measure(w) > 1 and _double_cons(w) and w.endswith("l"):
        w = w[:-1]
    return w


# ---------------------------------------------------------------- Snowball English (Porter2)

_VOWELS = "aeiouy"
_DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
_LI_ENDING = "cdeghkmnrt"

# Whole words with a fixed stem, and words left as they are (Porter2's exception lists).
_EXCEPTIONS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli",
    "singly": "singl", "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas",
    "cosmos": "cosmos", "bias": "bias", "andes": "andes",
}
# Words left unchanged once step 1a has run.
_AFTER_1A = {"inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed"}


def _regions(w: str) -> tuple[int, int]:
    def after_vc(start):
        for i in range(start + 1, len(w)):
            if w[i] not in _VOWELS and w[i - 1] in _VOWELS:
                return i + 1
        return len(w)
    for prefix in ("gener", "commun", "arsen"):
        if w.startswith(prefix):
            r1 = len(prefix)
            break
    else:
        r1 = after_vc(0)
    r2 = after_vc(r1) if r1 < len(w) else len(w)
    return r1, r2


def _short_syllable_end(w: str) -> bool:
    n = len(w)
    if n == 2:
        return w[0] in _VOWELS and w[1] not in _VOWELS
    return (n >= 3 and w[-3] not in _VOWELS and w[-2] in _VOWELS
            and w[-1] not in _VOWELS and w[-1] not in "wxY")


def _is_short_word(w: str, r1: int) -> bool:
    return r1 >= len(w) and _short_syllable_end(w)


@lru_cache(maxsize=200_000)
def snowball_stem(word: str) -> str:
    """Snowball English (Porter2) stem."""
    w = word
    if w in _EXCEPTIONS:
        return _EXCEPTIONS[w]
    if len(w) <= 2:
        return w
    if w.startswith("'"):
        w = w[1:]
    if w.startswith("y"):
        w = "Y" + w[1:]
    chars = list(w)
    for i in range(1, len(chars)):
        if chars[i] == "y" and chars[i - 1] in _VOWELS:
            chars[i] = "Y"
    w = "".join(chars)
    r1, r2 = _regions(w)

    # Step 0
    for suf in ("'s'", "'s", "'"):
        if w.endswith(suf):
            w = w[: -len(suf)]
            break
    # Step 1a
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith(("ied", "ies")):
        w = w[:-2] if len(w) > 4 else w[:-1]
    elif w.endswith(("us", "ss")):
        pass
    elif w.endswith("s"):
        if any(c in _VOWELS for c in w[:-2]):
            w = w[:-1]
    if w in _AFTER_1A:
        return w
    # Step 1b
    for suf in ("eedly", "ingly", "edly", "eed", "ing", "ed"):
        if w.endswith(suf):
            stem = w[: -len(suf)]
            if suf in ("eed", "eedly"):
                if len(stem) >= r1:
                    w = stem + "ee"
            elif any(c in _VOWELS for c in stem):
                w = stem
                if w.endswith(("at", "bl", "iz")):
                    w += "e"
                elif w.endswith(_DOUBLES):
                    w = w[:-1]
                elif _is_short_word(w, r1):
                    w += "e"
            break
    # Step 1c
    if len(w) > 2 and w[-1] in "yY" and w[-2] not in _VOWELS:
        w = w[:-1] + "i"
    # Step 2
    step2 = [("ization", "ize"), ("ational", "ate"), ("fulness", "ful"), ("ousness", "ous"),
             ("iveness", "ive"), ("tional", "tion"), ("biliti", "ble"), ("lessli", "less"),
             ("entli", "ent"), ("ation", "ate"), ("alism", "al"), ("aliti", "al"), ("ousli", "ous"),
             ("iviti", "ive"), ("fulli", "ful"), ("enci", "ence"), ("anci", "ance"), ("abli", "able"),
             ("izer", "ize"), ("ator", "ate"), ("alli", "al"), ("bli", "ble"), ("ogi", "og"), ("li", "")]
    for suf, rep in sorted(step2, key=lambda r: -len(r[0])):
        if w.endswith(suf):
            start = len(w) - len(suf)
            if start >= r1:
                if suf == "ogi":
                    if w[start - 1:start] == "l":
                        w = w[:start] + rep
                elif suf == "li":
                    if w[start - 1:start] and w[start - 1] in _LI_ENDING:
                        w = w[:start]
                else:
                    w = w[:start] + rep
            break
    # Step 3
    step3 = [("ational", "ate"), ("tional", "tion"), ("alize", "al"), ("icate", "ic"),
             ("iciti", "ic"), ("ative", ""), ("ical", "ic"), ("ness", ""), ("ful", "")]
    for suf, rep in sorted(step3, key=lambda r: -len(r[0])):
        if w.endswith(suf):
            start = len(w) - len(suf)
            if start >= r1 and (suf != "ative" or start >= r2):
                w = w[:start] + rep
            break
    # Step 4
    step4 = ["ement", "ance", "ence", "able", "ible", "ment", "ant", "ent", "ism", "ate", "iti",
             "ous", "ive", "ize", "ion", "al", "er", "ic"]
    for suf in sorted(step4, key=len, reverse=True):
        if w.endswith(suf):
            start = len(w) - len(suf)
            if start >= r2:
                if suf == "ion":
                    if w[start - 1:start] in ("s", "t"):
                        w = w[:start]
                else:
                    w = w[:start]
            break
    # Step 5
    if w.endswith("e"):
        start = len(w) - 1
        if start >= r2 or (start >= r1 and not _short_syllable_end(w[:-1])):
            w = w[:-1]
    elif w.endswith("l"):
        start = len(w) - 1
        if start >= r2 and w[-2:-1] == "l":
            w = w[:-1]
    return w.replace("Y", "y")


STEMMERS = {"porter": porter_stem, "snowball": snowball_stem}
