"""Plain sequential Python models of the jobs, for comparing with Spark."""

from __future__ import annotations


def replay(store: dict[str, str], log: list[tuple]) -> dict[str, tuple]:
    """``log`` rows are ``(seq, ns, key, op, value)``; returns key -> (value, seq)."""
    table = {k: (v, None) for k, v in store.items()}
    counters = {}
    for k, v in store.items():
        if k.endswith("_nextval"):
            try:
                counters[k[:-8]] = int(v)
            except ValueError:
                counters[k[:-8]] = 0
    seen = set()
    for seq, ns, key, op, value in sorted(log, key=lambda r: r[0]):
        if seq in seen:
            continue
        seen.add(seq)
        if op == "put":
            table[key] = (value, seq)
        elif op == "delete":
            table.pop(key, None)
        elif op == "append":
            n = counters.get(ns, 0)
            table[f"{ns}-{n}"] = (value, seq)
            counters[ns] = n + 1
            table[f"{ns}_nextval"] = (str(n + 1), seq)
        elif op == "truncate":
            for k in [k for k in table if k.startswith(ns + "-")]:
                del table[k]
    return table


def spans(controls: list[tuple], opens=("subscribe",), closes=("leave",)) -> list[tuple]:
    """``controls`` rows are ``(seq, group, conn, kind)``; returns (group, conn, start, end)."""
    live, out = {}, []
    for seq, group, conn, kind in sorted(controls, key=lambda r: r[0]):
        k = (group, conn)
        if kind in opens and k not in live:
            live[k] = seq
        elif kind in closes and k in live:
            out.append((group, conn, live.pop(k), seq))
    out += [(g, c, s, None) for (g, c), s in live.items()]
    return out


def fan_out(events: list[tuple]) -> list[tuple]:
    """``events`` rows are ``(seq, topic, conn, kind)``; returns (seq, topic, conn) deliveries."""
    live, out = {}, []
    for seq, topic, conn, kind in sorted(events, key=lambda r: r[0]):
        if kind == "subscribe":
            live.setdefault((topic, conn), seq)
        elif kind == "leave":
            live.pop((topic, conn), None)
        elif kind == "publish":
            out += [(seq, topic, c) for (t, c) in live if t == topic]
    return out


def merge_catalog(catalog: dict[str, str | None], posts: list[tuple], placeholder: str) -> dict[str, tuple]:
    """``catalog`` id -> photo; ``posts`` rows ``(seq, id, action, valid, usable, read_error, data)``.

    Returns id -> (photo, last_seq) after applying valid saves and deletes in seq order.
    """
    rows = {i: (p, None) for i, p in catalog.items()}
    for seq, book, action, valid, usable, read_error, data in sorted(posts, key=lambda r: r[0]):
        if action == "delete":
            rows.pop(book, None)
            continue
        if not valid:
            continue
        if usable:
            photo = placeholder if read_error else data
        elif book in rows:
            photo = rows[book][0]
        else:
            photo = placeholder
        rows[book] = (photo, seq)
    return rows
