"""Planar polygon predicates in lon/lat degrees, vectorised over pairs of shapes.

Shapes are lists of rings (outer ring first, holes after); a point is inside
by the even-odd rule over all rings, so holes are respected. Touching counts
as meeting.
"""

from __future__ import annotations

import numpy as np


def _segments(rings):
    segs = []
    for r in rings:
        a = np.asarray(r, dtype=np.float64)
        if len(a) < 2:
            continue
        b = np.roll(a, -1, axis=0)
        segs.append(np.concatenate([a, b], axis=1))
    return np.concatenate(segs) if segs else np.zeros((0, 4))


def points_in_shape(pts, rings) -> np.ndarray:
    """Even-odd containment of each point (n, 2) in the shape."""
    pts = np.asarray(pts, dtype=np.float64)
    s = _segments(rings)
    if len(s) == 0 or len(pts) == 0:
        return np.zeros(len(pts), dtype=bool)
    x, y = pts[:, 0:1], pts[:, 1:2]
    x1, y1, x2, y2 = s[:, 0], s[:, 1], s[:, 2], s[:, 3]
    crosses = (y1 > y) != (y2 > y)
    with np.errstate(divide="ignore", invalid="ignore"):
        xi = x1 + (y - y1) * (x2 - x1) / (y2 - y1)
    return (crosses & (x < xi)).sum(axis=1) % 2 == 1


def _orient(ax, ay, bx, by, cx, cy):
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _on_segment(ax, ay, bx, by, px, py):
    return (np.minimum(ax, bx) <= px) & (px <= np.maximum(ax, bx)) & (np.minimum(ay, by) <= py) & (py <= np.maximum(ay, by))


def segments_intersect(s, t) -> bool:
    """Whether any segment of s (n, 4) meets any segment of t (m, 4), touching included."""
    if len(s) == 0 or len(t) == 0:
        return False
    ax, ay, bx, by = (s[:, i:i + 1] for i in range(4))
    cx, cy, dx, dy = (t[None, :, i] for i in range(4))
    d1 = _orient(cx, cy, dx, dy, ax, ay)
    d2 = _orient(cx, cy, dx, dy, bx, by)
    d3 = _orient(ax, ay, bx, by, cx, cy)
    d4 = _orient(ax, ay, bx, by, dx, dy)
    proper = (((d1 > 0) & (d2 < 0)) | ((d1 < 0) & (d2 > 0))) & (((d3 > 0) & (d4 < 0)) | ((d3 < 0) & (d4 > 0)))
    touch = (
        ((d1 == 0) & _on_segment(cx, cy, dx, dy, ax, ay))
        | ((d2 == 0) & _on_segment(cx, cy, dx, dy, bx, by))
        | ((d3 == 0) & _on_segment(ax, ay, bx, by, cx, cy))
        | ((d4 == 0) & _on_segment(ax, ay, bx, by, dx, dy))
    )
    return bool((proper | touch).any())


def shapes_meet(a_rings, b_rings) -> bool:
    """Whether two shapes share any point."""
    sa, sb = _segments(a_rings), _segments(b_rings)
    if segments_intersect(sa, sb):
        return True
    if len(sa) and points_in_shape(sa[:1, :2], b_rings).any():
        return True
    if len(sb) and points_in_shape(sb[:1, :2], a_rings).any():
        return True
    # any vertex of one inside the other (covers nesting with holes)
    if len(sa) and points_in_shape(sa[:, :2], b_rings).any():
        return True
    if len(sb) and points_in_shape(sb[:, :2], a_rings).any():
        return True
    return False


def _point_segment_dist(px, py, s):
    x1, y1, x2, y2 = s[None, :, 0], s[None, :, 1], s[None, :, 2], s[None, :, 3]
    dx, dy = x2 - x1, y2 - y1
    l2 = dx * dx + dy * dy
    with np.errstate(divide="ignore", invalid="ignore"):
        t = np.where(l2 > 0, ((px - x1) * dx + (py - y1) * dy) / l2, 0.0)
    t = np.clip(t, 0.0, 1.0)
    qx, qy = x1 + t * dx, y1 + t * dy
    return np.hypot(px - qx, py - qy)


def shape_distance(a_rings, b_rings) -> float:
    """Smallest planar distance between two shapes (0 when they meet)."""
    if shapes_meet(a_rings, b_rings):
        return 0.0
    sa, sb = _segments(a_rings), _segments(b_rings)
    if len(sa) == 0 or len(sb) == 0:
        return float("inf")
    d1 = _point_segment_dist(sa[:, 0:1], sa[:, 1:2], sb).min()
    d2 = _point_segment_dist(sb[:, 0:1], sb[:, 1:2], sa).min()
    return float(min(d1, d2))


def clip_ring_to_box(ring, box):
    """Sutherland-Hodgman clip of one closed or open ring to (min_lon, min_lat, max_lon, max_lat)."""
    pts = [tuple(p) for p in ring]
    if len(pts) > 1 and pts[0] == pts[-1]:
        pts = pts[:-1]
    x0, y0, x1, y1 = box
    edges = (
        (lambda p: p[0] >= x0, lambda a, b: _cut_x(a, b, x0)),
        (lambda p: p[0] <= x1, lambda a, b: _cut_x(a, b, x1)),
        (lambda p: p[1] >= y0, lambda a, b: _cut_y(a, b, y0)),
        (lambda p: p[1] <= y1, lambda a, b: _cut_y(a, b, y1)),
    )
    for inside, cut in edges:
        if not pts:
            break
        out = []
        prev = pts[-1]
        for cur in pts:
            if inside(cur):
                if not inside(prev):
                    out.append(cut(prev, cur))
                out.append(cur)
            elif inside(prev):
                out.append(cut(prev, cur))
            prev = cur
        pts = out
    return pts


def _cut_x(a, b, x):
    t = (x - a[0]) / (b[0] - a[0])
    return (x, a[1] + t * (b[1] - a[1]))


def _cut_y(a, b, y):
    t = (y - a[1]) / (b[1] - a[1])
    return (a[0] + t * (b[0] - a[0]), y)


def ring_area(ring) -> float:
    a = np.asarray(ring, dtype=np.float64)
    if len(a) < 3:
        return 0.0
    x, y = a[:, 0], a[:, 1]
    return float(abs(np.dot(x, np.roll(y, -1)) - np.dot(y, np.roll(x, -1))) / 2.0)
