"""Plain restatements of the corpus operators, one text at a time."""

import hashlib
import re

from candela.llm import credentials

KINDS = ("assign", "access", "hex")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text, width=5):
    w = words(lower_ascii(text))
    return {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def components(texts, percent=80):
    """{key: (set size, smallest linked key)} by comparing all pairs that share a shingle."""
    sets = {key: shingle_set(text) for key, text in texts.items()}
    parent = {key: key for key in sets}

    def find(key):
        while parent[key] != key:
            key = parent[key]
        return key

    holders = {}
    for key, elements in sets.items():
        for element in elements:
            holders.setdefault(element, []).append(key)
    pairs = {(a, b) for held in holders.values() for i, a in enumerate(held) for b in held[i + 1:]}
    for a, b in pairs:
        common = len(sets[a] & sets[b])
        if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {key: (len(sets[key]), find(key)) for key in sets}


def passages(text, items, width=10):
    """(words, hit words, sorted ids of found items)"""
    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(t))

    w, hit, found = split(text), set(), set()
    for item, item_text in items:
        own = split(item_text)
        size = min(width, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(w) - size + 1) if size else ():
            if tuple(w[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(w), len(hit), sorted(found)


def sure_secrets(text):
    text, found = text or "", []
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for m in re.finditer(assign, text, re.ASCII):
        if len(m[2]) >= 6:
            found.append((m.start(), 0, m.end()))
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(found)]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def repeats(text, width=5):
    """Whether over a fifth of the words lie in word windows that occur twice or more."""
    w = words(text)
    windows = [tuple(w[i:i + width]) for i in range(len(w) - width + 1)]
    held = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(width)}
    return 100 * len(held) > 20 * len(w)


def linked(text, sure, reach):
    """Weak candidates by comparing each with every other part."""
    def found(pattern, kind, group=0):
        return [(m.start(group), kind, m.end(group)) for m in pattern.finditer(text)]

    scope = [m.start() for m in credentials._BLANK_LINE.finditer(text)]

    def near(parts, span):
        return any(max(p[0], span[0]) - min(p[2], span[2]) <= reach
                   and not any(min(p[0], span[0]) <= end < max(p[0], span[0]) for end in scope) for p in parts)

    idents = found(credentials._IDENT, "ident", 1)
    anchors = idents + [s for s in sure if s[1] == "access"]
    keys = [s for s in found(credentials._KEY, "key") if re.search("[0-9]", text[s[0]:s[2]])
            and re.search("[A-Za-z]", text[s[0]:s[2]]) and not any(a < s[2] and b > s[0] for a, _, b in sure)]
    secrets = keys + [s for s in sure if s[1] != "access"]
    return sorted([s for s in keys if near(anchors, s)] + [s for s in idents if near(secrets, s)]
                  + [s for s in found(credentials._ENDPOINT, "endpoint") if near(anchors, s) and near(secrets, s)])
