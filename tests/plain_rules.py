"""Plain-Python statements of the cleaning rules, for brute-force checks."""

import json

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def strip(s):
    return None if s is None else s.strip(WS)


def v(s):
    return ("" if s is None else str(s)).strip(WS)


def words(s):
    t = v(s)
    return 0 if t == "" else len(t.split())


def split_parts(s, seps):
    if s is None:
        return None
    parts, buf, i = [], [], 0
    while i < len(s):
        for sep in seps:
            if s.startswith(sep, i):
                parts.append("".join(buf))
                buf = []
                i += len(sep)
                break
        else:
            buf.append(s[i])
            i += 1
    parts.append("".join(buf))
    return [p.strip(WS) for p in parts]


def present(x):
    return x is not None and x != ""


def majority(values):
    counts = {}
    for x in values:
        if present(x):
            counts[x] = counts.get(x, 0) + 1
    if not counts:
        return ""
    best = max(counts.values())
    return min(k for k, n in counts.items() if n == best)


def concat(values, delim, dedup):
    out = []
    for x in values:
        if present(x) and not (dedup and x in out):
            out.append(x)
    return delim.join(out)


def squash(rows, key, strategies, order="row_id", alone=None):
    """rows: list of dicts. strategies: col -> ('majority'|'first'|'last'|('concat', delim, dedup))."""
    groups, out = {}, []
    for r in sorted(rows, key=lambda r: r[order]):
        k = key(r)
        if k is None or (alone and alone(r)):
            groups[("_alone", r[order])] = [r]
        else:
            groups.setdefault(k, []).append(r)
    for k, g in groups.items():
        res = {order: g[0][order], "n_rows": len(g)}
        for c, s in strategies.items():
            vals = [r[c] for r in g]
            if len(g) == 1:
                res[c] = vals[0]
            elif s == "majority":
                res[c] = majority(vals)
            elif s == "first":
                res[c] = vals[0] if vals[0] is not None else ""
            elif s == "last":
                res[c] = vals[-1] if vals[-1] is not None else ""
            else:
                res[c] = concat(vals, s[1], s[2])
        res["_key"] = k
        out.append(res)
    return out


def resume(manifest, listing):
    try:
        m = json.loads(manifest)
    except (json.JSONDecodeError, TypeError):
        return "invalid_manifest", None, None
    if not isinstance(m, dict):
        return "invalid_manifest", None, None
    step, cur = m.get("step"), m.get("current_file")
    for k in ("original_path", "step", "current_file", "history"):
        if k not in m:
            return f"missing_key:{k}", step, cur
    if cur not in listing:
        return "missing_current_file", step, cur
    return "ok", step, cur
