"""Plain single-machine versions of the corpus jobs, to compare results with."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

FIXED = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/")]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def statistics(text):
    w = words(text)
    seen = Counter(zip(w, w[1:], w[2:]))
    covered = set()
    for i in range(len(w) - 2):
        if seen[tuple(w[i:i + 3])] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in (text or "").split("\n") if words(x)]
    failed = len(w) < 50 or 100 * len(covered) > 50 * len(w)
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered), failed)


def targets(sizes):
    """Target words per source; ``sizes`` maps source (or None) to its words."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    budget, result, free = 1.5 * sum(sizes.values()), {}, set(order)
    while free:
        rate = (budget - sum(result.values())) / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * rate > 2 * sizes[s]}
        if not over:
            result |= {s: weight[s] * rate for s in free}
            break
        result |= {s: 2 * sizes[s] for s in over}
        free -= over
    return result


def url_rule(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(m[1]), m[2]) if m else ("", "")
    fits = [(h + p, v) for v, h, p in FIXED
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits, key=lambda x: len(x[0]), default=(None, None))


def leaks(text, items):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    doc, hit, found = re.findall(pattern, ascii_lower(text)), set(), set()
    at = defaultdict(list)
    for i, w in enumerate(doc):
        at[w].append(i)
    for item, passage in items:
        w = re.findall(pattern, ascii_lower(passage))
        size = min(10, len(w))
        for k in range(len(w) - size + 1 if w else 0):
            for i in at[w[k]]:
                if doc[i:i + size] == w[k:k + size]:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(doc), len(hit), len(found), digest, bool(hit)


def shingles(text):
    w = words(ascii_lower(text))
    if len(w) < 5:
        return {tuple(w)} if w else set()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}


def near_groups(rows):
    """Component of each row of ``(doc_id, text)``, by comparing all pairs that share a shingle."""
    sets, owners = [shingles(t) for _, t in rows], defaultdict(list)
    part = list(range(len(rows)))

    def root(i):
        while part[i] != i:
            i = part[i]
        return i

    for i, s in enumerate(sets):
        shared = Counter(j for x in s for j in owners[x])
        for j, n in shared.items():
            if 100 * n >= 75 * (len(s) + len(sets[j]) - n):
                part[root(i)] = root(j)
        for x in s:
            owners[x].append(i)
    ids = defaultdict(list)
    for i, (doc, _) in enumerate(rows):
        ids[root(i)].append(doc)
    lowest = {r: min((d for d in docs if d is not None), default=None) for r, docs in ids.items()}
    return [(doc, len(s), lowest[root(i)]) for i, ((doc, _), s) in enumerate(zip(rows, sets))]


def secrets(text):
    text, found = text or "", []
    assign = r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found += [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    spans = ",".join(f"{('assign', 'access', 'hex')[k]}:{s}:{e}" for s, k, e in sorted(found))
    kinds = Counter(k for _, k, _ in found)
    return kinds[0], kinds[1], kinds[2], hashlib.sha256(spans.encode()).hexdigest(), spans


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def chat_texts(turns):
    """Rendered conversations that no other one continues; ``turns`` are (conv_id, turn, role, text)."""
    whole = defaultdict(set)
    for conv, *turn in turns:
        whole[conv].add(tuple(turn))
    # Turns that share a number keep a fixed but free order, so only conversations without them are compared.
    clear = {c: [t[1:] for t in sorted(s, key=lambda t: (t[0] is None, t[0]))] for c, s in whole.items()
             if len({t[0] for t in s}) == len(s)}
    prefixes = {tuple(t[:n]) for t in clear.values() for n in range(1, len(t))}
    first, copies = {}, Counter(map(tuple, clear.values()))
    for c in sorted(clear):
        first.setdefault(tuple(clear[c]), c)
    mark = lambda s: s.replace("<|", "< |")
    render = lambda said: "".join(f"<|{mark(r if r is not None else 'unknown')}|>\n{mark(x or '')}<|end|>\n" for r, x in said)
    return {(c, len(said), copies[said], render(said)) for said, c in first.items() if said not in prefixes}, set(clear)


def auc(rows):
    """Chance that a row with label 1 scores higher than one with label 0; ``rows`` are (score, label)."""
    ordered, below, wins = sorted(rows), 0, 0
    for _, label in ordered:
        wins += below * label
        below += 1 - label
    positive = sum(label for _, label in rows)
    return wins / (positive * (len(rows) - positive))
