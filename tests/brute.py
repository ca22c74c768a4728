"""Plain-Python statements of the rules, used to check the Spark jobs.

These walk the raw rows one by one, exactly as the rules read, with no
attempt at efficiency.
"""

from __future__ import annotations

import json
import math
import re

WIN = {"win"}
LOSS = {"checkmated", "timeout", "resigned", "lose", "abandoned", "kingofthehill",
        "threecheck", "bughousepartnerlose"}
DRAW = {"agreed", "repetition", "stalemate", "insufficient", "50move", "timevsinsufficient"}

API_BASE = "https://api.arena-example.test/pub"


def outcome(code):
    if code in WIN:
        return "win"
    if code in LOSS:
        return "loss"
    if code in DRAW:
        return "draw"
    return None


def label(white_code, black_code):
    w, b = outcome(white_code), outcome(black_code)
    opposite = {"win": "loss", "loss": "win", "draw": "draw"}
    if w is None:
        return None
    if b is None or b == opposite[w]:
        return w
    return None


def score(code):
    return {"win": 1.0, "draw": 0.5, "loss": 0.0}.get(outcome(code))


def trailing_int(url):
    seg = url.rstrip("/").split("/")[-1]
    return int(seg) if re.fullmatch(r"[+-]?[0-9]+", seg) else 0


def coerce_rating(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, int):
        return value
    if isinstance(value, float):
        return int(value) if math.isfinite(value) else None
    if isinstance(value, str):
        s = value.strip()
        return int(s) if re.fullmatch(r"[+-]?[0-9]+", s) else None
    return None


def _usable(docs, url):
    row = docs.get(url)
    if row is None:
        return None
    status, body = row
    if status != 200 or body is None:
        return None
    try:
        parsed = json.loads(body)
    except ValueError:
        return None
    return parsed if parsed is not None else None


def _get(obj, key):
    return obj.get(key) if isinstance(obj, dict) else None


def _str(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def ingest_games(registry, api_docs, game_feed):
    """registry / api_docs / game_feed: lists of dicts.  Returns the kept
    games in game order (dicts with the published columns, no seq)."""
    docs = {}
    for d in api_docs:
        docs[d["url"]] = (d["http_status"], d["body"])
    listed = []
    for ev in sorted(registry, key=lambda r: r["event_pos"]):
        name = ev["label"]
        if ev["source"] == "docs":
            t = _usable(docs, f"{API_BASE}/tournament/{ev['slug']}")
            if t is None:
                raise ValueError(f"no usable tournament for {name}")
            for r_url in _get(t, "rounds") or []:
                rd = _usable(docs, r_url)
                if rd is None:
                    continue
                for g_url in _get(rd, "groups") or []:
                    gd = _usable(docs, g_url)
                    if gd is None:
                        continue
                    for game in _get(gd, "games") or []:
                        white, black = _get(game, "white"), _get(game, "black")
                        rated = _get(game, "rated")
                        listed.append({
                            "event": name, "round_number": trailing_int(r_url),
                            "group_number": trailing_int(g_url),
                            "game_url": _str(_get(game, "url")), "uuid": _str(_get(game, "uuid")),
                            "rules": _str(_get(game, "rules")),
                            "time_class": _str(_get(game, "time_class")),
                            "rated": rated if isinstance(rated, bool) else None,
                            "white_username": _str(_get(white, "username")),
                            "black_username": _str(_get(black, "username")),
                            "white_rating": coerce_rating(_get(white, "rating")),
                            "black_rating": coerce_rating(_get(black, "rating")),
                            "white_result": _str(_get(white, "result")),
                            "black_result": _str(_get(black, "result")),
                        })
        else:
            rows = [f for f in game_feed if f["event"] == name]
            rows.sort(key=lambda f: (f["round_number"], f["group_number"], f["board"],
                                     f["feed_id"]))
            for f in rows:
                g = f["game"] or {}
                white, black = g.get("white") or {}, g.get("black") or {}
                listed.append({
                    "event": name, "round_number": f["round_number"],
                    "group_number": f["group_number"], "game_url": g.get("url"),
                    "uuid": g.get("uuid"), "rules": g.get("rules"),
                    "time_class": g.get("time_class"), "rated": g.get("rated"),
                    "white_username": white.get("username"),
                    "black_username": black.get("username"),
                    "white_rating": white.get("rating"), "black_rating": black.get("rating"),
                    "white_result": white.get("result"), "black_result": black.get("result"),
                })
    seen, kept = set(), []
    for g in listed:
        key = g["uuid"] or g["game_url"] or None
        if key is not None:
            if key in seen:
                continue
            seen.add(key)
        kept.append(g)
    return kept


def form_snapshots(games):
    """games: dicts with seq, event, round_number, white/black username and
    result.  Returns {(event, round, player): (points, games, streak, recent)}."""
    entries = {}
    for g in games:
        for side_ix, side in enumerate(("white", "black")):
            name = g[f"{side}_username"]
            if name is None or name == "":
                continue
            entries.setdefault((g["event"], name.lower()), []).append(
                (g["round_number"], g["seq"], side_ix, score(g[f"{side}_result"])))
    out = {}
    for (event, player), es in entries.items():
        es.sort()
        for r in {e[0] for e in es}:
            hist = [e[3] for e in es if e[0] < r and e[3] is not None]
            streak = 0
            for s in hist:
                if s == 0.5:
                    streak = 0
                elif s == 1.0:
                    streak = streak + 1 if streak > 0 else 1
                else:
                    streak = streak - 1 if streak < 0 else -1
            last = hist[-3:]
            out[(event, r, player)] = (sum(hist), len(hist), streak,
                                       sum(last) / len(last) if last else 0.5)
    return out


def drop_reason(g, accounts):
    if g["rules"] != "chess":
        return "wrong_rules"
    if g["time_class"] != "blitz":
        return "not_blitz"
    if g["rated"] is not True:
        return "unrated"
    names = [(g[f"{s}_username"] or "").lower() if g[f"{s}_username"] is not None else None
             for s in ("white", "black")]
    if any(n is not None and n in accounts for n in names):
        return "fair_play"
    if label(g["white_result"], g["black_result"]) is None:
        return "unlabelable"
    return "kept"
