"""Vectorised H3 hexagonal grid arithmetic in NumPy.

Implements the parts of the public H3 specification (icosahedron faces,
gnomonic face projections, aperture-7 digit hierarchy, base-cell rotations)
that the traffic grid needs: point to cell, cell centre, cell boundary,
cell neighbours and parent cells. Every function takes and returns NumPy
arrays so that Spark can call it once per Arrow batch.

Only three constant tables are written out: the face centres, the azimuth of
each face's i axis, and the home face and coordinates of each base cell. The
larger tables (base cell at every face coordinate, the rotation into the base
cell's home frame, and the face-neighbour transforms) are derived from them
geometrically when the module is imported.
"""

from __future__ import annotations

import math

import numpy as np

# Geometry constants of the H3 projection.
EPSILON = 1e-16
M_SQRT3_2 = 0.8660254037844386467637231707529361834714
M_SIN60 = M_SQRT3_2
M_SQRT7 = 2.6457513110645905905016157536392604257102
M_AP7_ROT_RADS = 0.333473172251832115336090755351601070065900389
RES0_U_GNOMONIC = 0.38196601125010500003
TWO_PI = 2.0 * math.pi
NUM_BASE_CELLS = 122
MAX_RES = 15

# Latitude and longitude (radians) of the centre of each of the 20 icosahedron faces.
FACE_CENTER_GEO = np.array([
    [0.803582649718989942, 1.248397419617396099],
    [1.307747883455638156, 2.536945009877921159],
    [1.054751253523952054, -1.347517358900396623],
    [0.600191595538186799, -0.450603909469755746],
    [0.491715428198773866, 0.401988202911306943],
    [0.172745327415618701, 1.678146885280433686],
    [0.605929321571350690, 2.953923329812411617],
    [0.427370518328979641, -1.888876200336285401],
    [-0.079066118549212831, -0.733429513380867741],
    [-0.230961644455383637, 0.506495587332349035],
    [0.079066118549212831, 2.408163140208925497],
    [0.230961644455383637, -2.635097066257444203],
    [-0.172745327415618701, -1.463445768309359553],
    [-0.605929321571350690, -0.187669323777381622],
    [-0.427370518328979641, 1.252716453253507838],
    [-0.600191595538186799, 2.690988744120037492],
    [-0.491715428198773866, -2.739604450678486295],
    [-0.803582649718989942, -1.893195233972397139],
    [-1.307747883455638156, -0.604647643711872080],
    [-1.054751253523952054, 1.794075294689396615],
])

# Azimuth (radians) of the Class II i axis from each face centre; j and k follow
# at -120 and -240 degrees.
FACE_AXIS_AZ = np.array([
    5.619958268523939882, 5.760339081714187279, 0.780213654393430055,
    0.430469363979999913, 6.130269123335111400, 2.692877706530642877,
    2.982963003477243874, 3.532912002790141181, 3.494305004259568154,
    3.003214169499538391, 5.930472956509811562, 0.138378484090254847,
    0.448714947059150361, 0.158629650112549365, 5.891865957979238535,
    2.711123289609793325, 3.294508837434268316, 3.804819692245439833,
    3.664438879055192436, 2.361378999196363184,
])

# Home face and res-0 (i, j, k) of every base cell, in base cell order 0..121.
BASE_CELL_HOME = np.array([
    [1, 1, 0, 0], [2, 1, 1, 0], [1, 0, 0, 0], [2, 1, 0, 0], [0, 2, 0, 0],
    [1, 1, 1, 0], [1, 0, 0, 1], [2, 0, 0, 0], [0, 1, 0, 0], [2, 0, 1, 0],
    [1, 0, 1, 0], [1, 0, 1, 1], [3, 1, 0, 0], [3, 1, 1, 0], [11, 2, 0, 0],
    [4, 1, 0, 0], [0, 0, 0, 0], [6, 0, 1, 0], [0, 0, 0, 1], [2, 0, 1, 1],
    [7, 0, 0, 1], [2, 0, 0, 1], [0, 1, 1, 0], [6, 0, 0, 1], [10, 2, 0, 0],
    [6, 0, 0, 0], [3, 0, 0, 0], [11, 1, 0, 0], [4, 1, 1, 0], [3, 0, 1, 0],
    [0, 0, 1, 1], [4, 0, 0, 0], [5, 0, 1, 0], [0, 0, 1, 0], [7, 0, 1, 0],
    [11, 1, 1, 0], [7, 0, 0, 0], [10, 1, 0, 0], [12, 2, 0, 0], [6, 1, 0, 1],
    [7, 1, 0, 1], [4, 0, 0, 1], [3, 0, 0, 1], [3, 0, 1, 1], [4, 0, 1, 0],
    [6, 1, 0, 0], [11, 0, 0, 0], [8, 0, 0, 1], [5, 0, 0, 1], [14, 2, 0, 0],
    [5, 0, 0, 0], [12, 1, 0, 0], [10, 1, 1, 0], [4, 0, 1, 1], [12, 1, 1, 0],
    [7, 1, 0, 0], [11, 0, 1, 0], [10, 0, 0, 0], [13, 2, 0, 0], [10, 0, 0, 1],
    [11, 0, 0, 1], [9, 0, 1, 0], [8, 0, 1, 0], [6, 2, 0, 0], [8, 0, 0, 0],
    [9, 0, 0, 1], [14, 1, 0, 0], [5, 1, 0, 1], [16, 0, 1, 1], [8, 1, 0, 1],
    [5, 1, 0, 0], [12, 0, 0, 0], [7, 2, 0, 0], [12, 0, 1, 0], [10, 0, 1, 0],
    [9, 0, 0, 0], [13, 1, 0, 0], [16, 0, 0, 1], [15, 0, 1, 1], [15, 0, 1, 0],
    [16, 0, 1, 0], [14, 1, 1, 0], [13, 1, 1, 0], [5, 2, 0, 0], [8, 1, 0, 0],
    [14, 0, 0, 0], [9, 1, 0, 1], [14, 0, 0, 1], [17, 0, 0, 1], [12, 0, 0, 1],
    [16, 0, 0, 0], [17, 0, 1, 1], [15, 0, 0, 1], [16, 1, 0, 1], [9, 1, 0, 0],
    [15, 0, 0, 0], [13, 0, 0, 0], [8, 2, 0, 0], [13, 0, 1, 0], [17, 1, 0, 1],
    [19, 0, 1, 0], [14, 0, 1, 0], [19, 0, 1, 1], [17, 0, 1, 0], [13, 0, 0, 1],
    [17, 0, 0, 0], [16, 1, 0, 0], [9, 2, 0, 0], [15, 1, 0, 1], [15, 1, 0, 0],
    [18, 0, 1, 1], [18, 0, 0, 1], [19, 0, 0, 1], [17, 1, 0, 0], [19, 0, 0, 0],
    [18, 0, 1, 0], [18, 1, 0, 1], [17, 2, 0, 0], [19, 1, 0, 0], [18, 0, 0, 0],
    [18, 1, 1, 0], [18, 1, 0, 0],
], dtype=np.int64)

# The 12 pentagon base cells and, for each, the two faces on which its
# digits are rotated clockwise rather than counter-clockwise.
PENTAGON_CW_FACES = {
    4: (-1, -1), 14: (2, 6), 24: (1, 5), 38: (3, 7), 49: (0, 9), 58: (4, 8),
    63: (11, 15), 72: (12, 16), 83: (10, 19), 97: (13, 17), 107: (14, 18),
    117: (-1, -1),
}

# Digit values of the unit ijk directions.
CENTER_DIGIT, K_AXES_DIGIT, J_AXES_DIGIT, JK_AXES_DIGIT = 0, 1, 2, 3
I_AXES_DIGIT, IK_AXES_DIGIT, IJ_AXES_DIGIT, INVALID_DIGIT = 4, 5, 6, 7
UNIT_VECS = np.array(
    [[0, 0, 0], [0, 0, 1], [0, 1, 0], [0, 1, 1], [1, 0, 0], [1, 0, 1], [1, 1, 0]],
    dtype=np.int64,
)
# Digit after a 60 degree rotation, counter-clockwise and clockwise.
ROT60_CCW = np.array([0, 5, 3, 1, 6, 4, 2, 7], dtype=np.int64)
ROT60_CW = np.array([0, 3, 6, 2, 5, 1, 4, 7], dtype=np.int64)

# Index of ijk triples that are valid res-0 face coordinates (0..2 each).
IJ, KI, JK = 1, 2, 3

H3_INIT = np.int64(35184372088831)  # all fifteen digits set to 7
H3_MODE_CELL = np.int64(1) << np.int64(59)


# ---------------------------------------------------------------------------
# small vector helpers on (n, 3) integer arrays, held column by column: numpy then
# works along the points, not along three numbers at a time


def _columns(*c):
    return np.stack(c).T


def _normalize(c):
    return c - np.minimum(np.minimum(c[:, 0], c[:, 1]), c[:, 2])[:, None]


def _scale_add(c, iv, jv, kv):
    return _normalize(_columns(*[c[:, 0] * i + c[:, 1] * j + c[:, 2] * k for i, j, k in zip(iv, jv, kv, strict=True)]))


def _down_ap7(c):
    return _scale_add(c, [3, 0, 1], [1, 3, 0], [0, 1, 3])


def _down_ap7r(c):
    return _scale_add(c, [3, 1, 0], [0, 3, 1], [1, 0, 3])


def _down_ap3(c):
    return _scale_add(c, [2, 0, 1], [1, 2, 0], [0, 1, 2])


def _down_ap3r(c):
    return _scale_add(c, [2, 1, 0], [0, 2, 1], [1, 0, 2])


def _rotate60ccw(c):
    return _scale_add(c, [1, 1, 0], [0, 1, 1], [1, 0, 1])


def _rotate60cw(c):
    return _scale_add(c, [1, 0, 1], [1, 1, 0], [0, 1, 1])


def _lround(x):
    return np.where(x >= 0, np.floor(x + 0.5), np.ceil(x - 0.5)).astype(np.int64)


def _up_ap7(c):
    i = c[:, 0] - c[:, 2]
    j = c[:, 1] - c[:, 2]
    out = _columns(_lround((3 * i - j) / 7.0), _lround((i + 2 * j) / 7.0), np.zeros_like(i))
    return _normalize(out)


def _up_ap7r(c):
    i = c[:, 0] - c[:, 2]
    j = c[:, 1] - c[:, 2]
    out = _columns(_lround((2 * i + j) / 7.0), _lround((3 * j - i) / 7.0), np.zeros_like(i))
    return _normalize(out)


def _is_class3(res):
    return (np.asarray(res) % 2) == 1


def _pos_angle(a):
    t = np.fmod(a, TWO_PI)
    return np.where(t < 0, t + TWO_PI, t)


# ---------------------------------------------------------------------------
# sphere helpers


def _geo_to_vec3(lat, lng):
    cl = np.cos(lat)
    return np.stack([np.cos(lng) * cl, np.sin(lng) * cl, np.sin(lat)], axis=-1)


FACE_CENTER_POINT = _geo_to_vec3(FACE_CENTER_GEO[:, 0], FACE_CENTER_GEO[:, 1])


def _azimuth(lat1, lng1, lat2, lng2):
    return np.arctan2(
        np.cos(lat2) * np.sin(lng2 - lng1),
        np.cos(lat1) * np.sin(lat2) - np.sin(lat1) * np.cos(lat2) * np.cos(lng2 - lng1),
    )


def _az_distance(lat1, lng1, az, dist):
    """Point at great-circle distance ``dist`` and azimuth ``az`` from (lat1, lng1)."""
    az = _pos_angle(az)
    sinlat = np.sin(lat1) * np.cos(dist) + np.cos(lat1) * np.sin(dist) * np.cos(az)
    sinlat = np.clip(sinlat, -1.0, 1.0)
    lat2 = np.arcsin(sinlat)
    invcos = np.cos(lat2)
    sinlng = np.where(invcos > EPSILON, np.sin(az) * np.sin(dist) / np.where(invcos > EPSILON, invcos, 1.0), 0.0)
    coslng = np.where(
        invcos > EPSILON,
        (np.cos(dist) - np.sin(lat1) * np.sin(lat2)) / np.where(invcos > EPSILON, np.cos(lat1) * invcos, 1.0),
        1.0,
    )
    sinlng = np.clip(sinlng, -1.0, 1.0)
    coslng = np.clip(coslng, -1.0, 1.0)
    lng2 = lng1 + np.arctan2(sinlng, coslng)
    lng2 = np.where(lng2 > math.pi, lng2 - TWO_PI, lng2)
    lng2 = np.where(lng2 < -math.pi, lng2 + TWO_PI, lng2)
    # exact poles and zero distance
    lat2 = np.where(dist < EPSILON, lat1, lat2)
    lng2 = np.where(dist < EPSILON, lng1, lng2)
    return lat2, lng2


# ---------------------------------------------------------------------------
# face projections


def _closest_face(lat, lng):
    v = _geo_to_vec3(lat, lng)
    x, y, z = [(v[:, k, None] - FACE_CENTER_POINT[None, :, k]) ** 2 for k in range(3)]
    d2 = x + y + z
    face = d2.argmin(axis=1)
    return face, d2[np.arange(len(face)), face]


def _geo_to_hex2d(lat, lng, face, sqd, res):
    r = np.arccos(np.clip(1.0 - sqd / 2.0, -1.0, 1.0))
    fc = FACE_CENTER_GEO[face]
    theta = _pos_angle(FACE_AXIS_AZ[face] - _pos_angle(_azimuth(fc[:, 0], fc[:, 1], lat, lng)))
    theta = np.where(_is_class3(res), _pos_angle(theta - M_AP7_ROT_RADS), theta)
    r = np.tan(r) / RES0_U_GNOMONIC * np.power(M_SQRT7, res)
    zero = r < EPSILON
    x = np.where(zero, 0.0, r * np.cos(theta))
    y = np.where(zero, 0.0, r * np.sin(theta))
    return x, y


def _hex2d_to_geo(x, y, face, res, substrate):
    r = np.hypot(x, y)
    theta = np.arctan2(y, x)
    r = r / np.power(M_SQRT7, res)
    if substrate:
        r = r / 3.0
        r = np.where(_is_class3(res), r / M_SQRT7, r)
    r = np.arctan(r * RES0_U_GNOMONIC)
    if not substrate:
        theta = np.where(_is_class3(res), _pos_angle(theta + M_AP7_ROT_RADS), theta)
    theta = _pos_angle(FACE_AXIS_AZ[face] - theta)
    fc = FACE_CENTER_GEO[face]
    lat, lng = _az_distance(fc[:, 0], fc[:, 1], theta, r)
    centre = np.hypot(x, y) < EPSILON
    lat = np.where(centre, fc[:, 0], lat)
    lng = np.where(centre, fc[:, 1], lng)
    return lat, lng


def _hex2d_to_ijk(x, y):
    a1 = np.abs(x)
    a2 = np.abs(y)
    x2 = a2 / M_SIN60
    x1 = a1 + x2 / 2.0
    m1 = np.floor(x1).astype(np.int64)
    m2 = np.floor(x2).astype(np.int64)
    r1 = x1 - m1
    r2 = x2 - m2

    i = np.empty_like(m1)
    j = np.empty_like(m2)

    c1 = r1 < 0.5
    c1a = c1 & (r1 < 1.0 / 3.0)
    c1b = c1 & ~(r1 < 1.0 / 3.0)
    c2 = ~c1
    c2a = c2 & (r1 < 2.0 / 3.0)
    c2b = c2 & ~(r1 < 2.0 / 3.0)

    # r1 < 1/3
    sel = c1a
    i[sel] = m1[sel]
    j[sel] = np.where(r2[sel] < (1.0 + r1[sel]) / 2.0, m2[sel], m2[sel] + 1)
    # 1/3 <= r1 < 1/2
    sel = c1b
    j[sel] = np.where(r2[sel] < (1.0 - r1[sel]), m2[sel], m2[sel] + 1)
    i[sel] = np.where(((1.0 - r1[sel]) <= r2[sel]) & (r2[sel] < 2.0 * r1[sel]), m1[sel] + 1, m1[sel])
    # 1/2 <= r1 < 2/3
    sel = c2a
    j[sel] = np.where(r2[sel] < (1.0 - r1[sel]), m2[sel], m2[sel] + 1)
    i[sel] = np.where(((2.0 * r1[sel] - 1.0) < r2[sel]) & (r2[sel] < (1.0 - r1[sel])), m1[sel], m1[sel] + 1)
    # r1 >= 2/3
    sel = c2b
    i[sel] = m1[sel] + 1
    j[sel] = np.where(r2[sel] < r1[sel] / 2.0, m2[sel], m2[sel] + 1)

    # fold across the axes
    negx = x < 0.0
    even = (j % 2) == 0
    axis_even = j // 2
    axis_odd = (j + 1) // 2
    i = np.where(negx & even, i - 2 * (i - axis_even), i)
    i = np.where(negx & ~even, i - (2 * (i - axis_odd) + 1), i)
    negy = y < 0.0
    # C integer division truncates toward zero
    half = np.trunc((2 * j + 1) / 2.0).astype(np.int64)
    i = np.where(negy, i - half, i)
    j = np.where(negy, -j, j)
    return _normalize(np.stack([i, j, np.zeros_like(i)], axis=1))


def _ijk_to_hex2d(c):
    i = c[:, 0] - c[:, 2]
    j = c[:, 1] - c[:, 2]
    return i - 0.5 * j, j * M_SQRT3_2


# ---------------------------------------------------------------------------
# derived tables


def _res0_geo(face, ijk):
    face = np.asarray(face, dtype=np.int64)
    x, y = _ijk_to_hex2d(np.asarray(ijk, dtype=np.int64))
    return _hex2d_to_geo(x, y, face, np.zeros_like(face), False)


def _angle_between(lat1, lng1, lat2, lng2):
    a = _geo_to_vec3(lat1, lng1)
    b = _geo_to_vec3(lat2, lng2)
    return np.arccos(np.clip((a * b).sum(axis=-1), -1.0, 1.0))


def _frame_angle(src_face, x, y, dst_face, res=0):
    """Angle in ``dst_face``'s hex plane of the ``src_face`` i axis at (x, y)."""
    n = len(src_face)
    zeros = np.zeros(n, dtype=np.int64) + res
    lat0, lng0 = _hex2d_to_geo(x, y, src_face, zeros, False)
    lat1, lng1 = _hex2d_to_geo(x + 1e-4, y, src_face, zeros, False)
    fc0 = FACE_CENTER_POINT[dst_face]
    v0 = _geo_to_vec3(lat0, lng0)
    v1 = _geo_to_vec3(lat1, lng1)
    sqd0 = ((v0 - fc0) ** 2).sum(axis=1)
    sqd1 = ((v1 - fc0) ** 2).sum(axis=1)
    x0, y0 = _geo_to_hex2d(lat0, lng0, dst_face, sqd0, zeros)
    x1, y1 = _geo_to_hex2d(lat1, lng1, dst_face, sqd1, zeros)
    return np.arctan2(y1 - y0, x1 - x0)


def _build_tables():
    home_face = BASE_CELL_HOME[:, 0]
    home_ijk = BASE_CELL_HOME[:, 1:]
    bc_lat, bc_lng = _res0_geo(home_face, home_ijk)
    bc_vec = _geo_to_vec3(bc_lat, bc_lng)

    # base cell and rotation for every (face, i, j, k) with coordinates 0..2
    grid = np.array([(f, i, j, k) for f in range(20) for i in range(3) for j in range(3) for k in range(3)], dtype=np.int64)
    norm = _normalize(grid[:, 1:])
    lat, lng = _res0_geo(grid[:, 0], norm)
    v = _geo_to_vec3(lat, lng)
    bc = np.argmax(v @ bc_vec.T, axis=1)
    x, y = _ijk_to_hex2d(norm)
    ang = _frame_angle(grid[:, 0], x, y, home_face[bc])
    rot = np.mod(np.rint(ang / (math.pi / 3.0)).astype(np.int64), 6)
    is_home = (grid[:, 0] == home_face[bc]) & (norm == home_ijk[bc]).all(axis=1)
    rot = np.where(is_home, 0, rot)
    # a pentagon lacks one of six sectors, so the face beyond the gap is turned once less, or once more
    for pent, (a, b) in PENTAGON_CW_FACES.items():
        own = bc == pent
        if a < 0:
            rot = np.where(own & (rot > 3), rot - 1, rot)
        else:
            rot = np.where(own & (rot == 0) & ((grid[:, 0] == a) | (grid[:, 0] == b)), 1, rot)
    fijk_bc = bc.reshape(20, 3, 3, 3)
    fijk_rot = rot.reshape(20, 3, 3, 3)

    # icosahedron vertices of each face (ijk (2,0,0), (0,2,0), (0,0,2))
    corners = np.array([[2, 0, 0], [0, 2, 0], [0, 0, 2]], dtype=np.int64)
    face_vertex_vec = np.zeros((20, 3, 3))
    for f in range(20):
        la, ln = _res0_geo(np.full(3, f), corners)
        face_vertex_vec[f] = _geo_to_vec3(la, ln)

    # neighbours across the IJ, KI and JK edges: face, rotation, translation
    neighbours = np.zeros((20, 4, 5), dtype=np.int64)
    edge_corners = {IJ: (0, 1), KI: (2, 0), JK: (1, 2)}
    for f in range(20):
        neighbours[f, 0] = [f, 0, 0, 0, 0]
        for quad, (a, b) in edge_corners.items():
            va, vb = face_vertex_vec[f, a], face_vertex_vec[f, b]
            nb = -1
            for g in range(20):
                if g == f:
                    continue
                da = np.abs(face_vertex_vec[g] - va).sum(axis=1).min()
                db = np.abs(face_vertex_vec[g] - vb).sum(axis=1).min()
                if da < 1e-9 and db < 1e-9:
                    nb = g
            mid = (corners[a] + corners[b]) // 2
            mx, my = _ijk_to_hex2d(mid[None, :])
            ang = _frame_angle(np.array([f]), mx, my, np.array([nb]))[0]
            r = int(np.mod(np.rint(ang / (math.pi / 3.0)), 6))
            # translation so that corner a of f lands on the same vertex in nb
            ia = int(np.argmin(np.abs(face_vertex_vec[nb] - va).sum(axis=1)))
            pa = corners[a][None, :]
            for _ in range(r):
                pa = _rotate60ccw(pa)
            t = corners[ia] - pa[0]
            neighbours[f, quad] = [nb, r, t[0], t[1], t[2]]
    return fijk_bc, fijk_rot, neighbours, bc_lat, bc_lng


FIJK_BASE_CELL, FIJK_ROT, FACE_NEIGHBOURS, BASE_CELL_LAT, BASE_CELL_LNG = _build_tables()

IS_PENTAGON = np.zeros(NUM_BASE_CELLS, dtype=bool)
IS_PENTAGON[list(PENTAGON_CW_FACES)] = True
PENT_CW = np.full((NUM_BASE_CELLS, 2), -1, dtype=np.int64)
for _bc, _faces in PENTAGON_CW_FACES.items():
    PENT_CW[_bc] = _faces

MAX_DIM_BY_CII_RES = np.array([2 * 7 ** (r // 2) if r % 2 == 0 else -1 for r in range(MAX_RES + 2)], dtype=np.int64)
UNIT_SCALE_BY_CII_RES = np.array([7 ** (r // 2) if r % 2 == 0 else -1 for r in range(MAX_RES + 2)], dtype=np.int64)


# ---------------------------------------------------------------------------
# index bit fields


def get_resolution(h):
    return ((np.asarray(h, dtype=np.int64) >> 52) & 15).astype(np.int64)


def get_base_cell(h):
    return ((np.asarray(h, dtype=np.int64) >> 45) & 127).astype(np.int64)


def _get_digit(h, r):
    shift = (MAX_RES - np.asarray(r, dtype=np.int64)) * 3
    return (h >> shift) & 7


def _set_digit(h, r, d):
    shift = (MAX_RES - np.asarray(r, dtype=np.int64)) * 3
    return (h & ~(np.int64(7) << shift)) | (np.asarray(d, dtype=np.int64) << shift)


def _leading_nonzero_digit(h):
    res = get_resolution(h)
    out = np.zeros(len(h), dtype=np.int64)
    found = np.zeros(len(h), dtype=bool)
    for r in range(1, MAX_RES + 1):
        d = _get_digit(h, r)
        take = (~found) & (r <= res) & (d != 0)
        out = np.where(take, d, out)
        found |= take
    return out


def _rotate_digits(h, table, mask):
    res = get_resolution(h)
    for r in range(1, MAX_RES + 1):
        live = mask & (r <= res)
        if live.any():
            d = _get_digit(h, r)
            h = np.where(live, _set_digit(h, r, table[d]), h)
    return h


def _rotate_pent60ccw(h, mask):
    res = get_resolution(h)
    found = np.zeros(len(h), dtype=bool)
    for r in range(1, MAX_RES + 1):
        live = mask & (r <= res)
        if not live.any():
            continue
        d = _get_digit(h, r)
        h = np.where(live, _set_digit(h, r, ROT60_CCW[d]), h)
        first = live & ~found & (_get_digit(h, r) != 0)
        if first.any():
            found |= first
            lead_k = first & (_leading_nonzero_digit(h) == K_AXES_DIGIT)
            h = _rotate_digits(h, ROT60_CCW, lead_k)
    return h


# ---------------------------------------------------------------------------
# point to cell


def _face_ijk_to_h3(face, ijk, res):
    n = len(face)
    res = np.broadcast_to(np.asarray(res, dtype=np.int64), (n,)).copy()
    h = np.full(n, H3_INIT, dtype=np.int64) | H3_MODE_CELL | (res << 52)
    c = ijk.copy()
    for r in range(MAX_RES - 1, -1, -1):
        live = r < res
        if not live.any():
            continue
        last = c.copy()
        cls3 = _is_class3(r + 1)
        if cls3:
            up = _up_ap7(c)
            centre = _down_ap7(up)
        else:
            up = _up_ap7r(c)
            centre = _down_ap7r(up)
        diff = _normalize(last - centre)
        digit = diff[:, 0] * 4 + diff[:, 1] * 2 + diff[:, 2]
        h = np.where(live, _set_digit(h, r + 1, digit), h)
        c = np.where(live[:, None], up, c)
    valid = (c >= 0).all(axis=1) & (c <= 2).all(axis=1)
    ci = np.clip(c, 0, 2)
    bc = FIJK_BASE_CELL[face, ci[:, 0], ci[:, 1], ci[:, 2]]
    rots = FIJK_ROT[face, ci[:, 0], ci[:, 1], ci[:, 2]]
    h = (h & ~(np.int64(127) << 45)) | (bc << 45)
    pent = IS_PENTAGON[bc]
    if pent.any():
        lead_k = pent & (_leading_nonzero_digit(h) == K_AXES_DIGIT)
        cw = lead_k & ((PENT_CW[bc, 0] == face) | (PENT_CW[bc, 1] == face))
        h = _rotate_digits(h, ROT60_CW, cw)
        h = _rotate_digits(h, ROT60_CCW, lead_k & ~cw)
        for k in range(1, 6):
            h = _rotate_pent60ccw(h, pent & (rots >= k))
    hexes = ~pent
    for k in range(1, 6):
        h = _rotate_digits(h, ROT60_CCW, hexes & (rots >= k))
    return np.where(valid, h, np.int64(0))


def latlng_to_cell(lat_deg, lng_deg, res):
    """H3 cell ids of points given in degrees; 0 where the input is not finite."""
    lat = np.radians(np.asarray(lat_deg, dtype=np.float64))
    lng = np.radians(np.asarray(lng_deg, dtype=np.float64))
    n = lat.shape[0]
    res = np.broadcast_to(np.asarray(res, dtype=np.int64), (n,)).copy()
    ok = np.isfinite(lat) & np.isfinite(lng) & (res >= 0) & (res <= MAX_RES)
    out = np.zeros(n, dtype=np.int64)
    if not ok.any():
        return out
    la, ln, rs = lat[ok], lng[ok], res[ok]
    face, sqd = _closest_face(la, ln)
    x, y = _geo_to_hex2d(la, ln, face, sqd, rs)
    ijk = np.asfortranarray(_hex2d_to_ijk(x, y))
    out[ok] = _face_ijk_to_h3(face, ijk, rs)
    return out


# ---------------------------------------------------------------------------
# cell to face coordinates


def _adjust_overage(face, c, res, pent_leading4, substrate):
    """One overage step; returns new face, coordinates and an overage code.

    Codes: 0 no overage, 1 on a face edge (substrate only), 2 moved to a new face.
    """
    max_dim = MAX_DIM_BY_CII_RES[res] * (3 if substrate else 1)
    unit = UNIT_SCALE_BY_CII_RES[res] * (3 if substrate else 1)
    s = c.sum(axis=1)
    over = s > max_dim
    code = np.where(substrate & (s == max_dim), 1, 0)
    if not over.any():
        return face, c, code
    quad = np.where(c[:, 2] > 0, np.where(c[:, 1] > 0, JK, KI), IJ)
    c = c.copy()
    p4 = over & (quad == KI) & pent_leading4
    if p4.any():
        origin = np.stack([max_dim, np.zeros_like(max_dim), np.zeros_like(max_dim)], axis=1)
        tmp = _rotate60cw(c - origin) + origin
        c = np.where(p4[:, None], _normalize(tmp), c)
    nb = FACE_NEIGHBOURS[face, quad]
    new_face = np.where(over, nb[:, 0], face)
    rots = np.where(over, nb[:, 1], 0)
    for k in range(1, 6):
        m = rots >= k
        if m.any():
            c = np.where(m[:, None], _rotate60ccw(c), c)
    trans = nb[:, 2:] * unit[:, None]
    c = np.where(over[:, None], _normalize(c + trans), c)
    code = np.where(over, 2, code)
    if substrate:
        code = np.where(over & (c.sum(axis=1) == max_dim), 1, code)
    return new_face, c, code


def _h3_to_face_ijk(h):
    h = np.asarray(h, dtype=np.int64)
    bc = get_base_cell(h)
    res = get_resolution(h)
    pent = IS_PENTAGON[bc]
    lead = _leading_nonzero_digit(h)
    h = _rotate_digits(h, ROT60_CW, pent & (lead == 5))
    face = BASE_CELL_HOME[bc, 0].copy()
    c = BASE_CELL_HOME[bc, 1:].copy()
    possible = pent | ~((res == 0) | (c == 0).all(axis=1))
    for r in range(1, MAX_RES + 1):
        live = r <= res
        if not live.any():
            continue
        nc = _down_ap7(c) if r % 2 == 1 else _down_ap7r(c)
        d = _get_digit(h, r)
        nc = _normalize(nc + UNIT_VECS[np.minimum(d, 6)])
        c = np.where(live[:, None], nc, c)
    if not possible.any():
        return face, c, res
    orig = c.copy()
    cls3 = _is_class3(res)
    work_res = np.where(cls3, res + 1, res)
    cw = np.where(cls3[:, None], _down_ap7r(c), c)
    lead = _leading_nonzero_digit(h)
    p4 = pent & (lead == 4)
    nf, nc, code = _adjust_overage(face, cw, work_res, p4, False)
    moved = possible & (code != 0)
    # secondary overages for pentagons
    for _ in range(3):
        again = moved & pent
        if not again.any():
            break
        nf2, nc2, code2 = _adjust_overage(nf, nc, work_res, np.zeros_like(p4), False)
        nf = np.where(again, nf2, nf)
        nc = np.where(again[:, None], nc2, nc)
    back = np.where(cls3[:, None], _up_ap7r(nc), nc)
    face = np.where(moved, nf, face)
    c = np.where(moved[:, None], back, orig)
    return face, c, res


def cell_to_latlng(h):
    """Centre (lat, lng) in degrees of each cell."""
    face, c, res = _h3_to_face_ijk(h)
    x, y = _ijk_to_hex2d(c)
    lat, lng = _hex2d_to_geo(x, y, face, res, False)
    return np.degrees(lat), np.degrees(lng)


VERTS_CII = np.array([[2, 1, 0], [1, 2, 0], [0, 2, 1], [0, 1, 2], [1, 0, 2], [2, 0, 1]], dtype=np.int64)
VERTS_CIII = np.array([[5, 4, 0], [1, 5, 0], [0, 5, 4], [0, 1, 5], [4, 0, 5], [5, 0, 1]], dtype=np.int64)


def cell_to_boundary(h):
    """Boundary vertices of cells as (n, 6) lat and lng arrays in degrees; a pentagon's last vertex is repeated.

    The vertices follow H3's counter-clockwise order starting from the i axis.
    Cells whose edges cross an icosahedron edge at an odd resolution would need
    an extra vertex on that edge; cells used here lie inside one face.
    """
    face, c, res = _h3_to_face_ijk(h)
    cls3 = _is_class3(res)
    c = _down_ap3r(_down_ap3(c))
    c = np.where(cls3[:, None], _down_ap7r(c), c)
    adj_res = np.where(cls3, res + 1, res)
    lats = np.empty((len(face), 6))
    lngs = np.empty((len(face), 6))
    zeros = np.zeros(len(face), dtype=bool)
    pent = IS_PENTAGON[get_base_cell(h)] & (_leading_nonzero_digit(np.asarray(h, dtype=np.int64)) == CENTER_DIGIT)
    for v in range(6):
        at = np.where(pent, min(v, 4), v)
        verts = np.where(cls3[:, None], VERTS_CIII[at], VERTS_CII[at])
        vc = _normalize(c + verts)
        vf, vc, code = _adjust_overage(face, vc, adj_res, zeros, True)
        for _ in range(2):  # a pentagon's vertices may lie two faces on
            nf, nc, again = _adjust_overage(vf, vc, adj_res, zeros, True)
            on = pent & (code == 2)
            vf, vc, code = np.where(on, nf, vf), np.where(on[:, None], nc, vc), np.where(on, again, code)
        x, y = _ijk_to_hex2d(vc)
        la, ln = _hex2d_to_geo(x, y, vf, adj_res, True)
        lats[:, v] = np.degrees(la)
        lngs[:, v] = np.degrees(ln)
    return lats, lngs


def cell_to_parent(h, parent_res):
    """Parent cell ids at ``parent_res`` (0 where the cell is coarser)."""
    h = np.asarray(h, dtype=np.int64)
    res = get_resolution(h)
    p = np.int64(parent_res)
    out = (h & ~(np.int64(15) << 52)) | (p << 52)
    low = (np.int64(1) << (3 * (MAX_RES - p))) - 1
    out = out | low
    return np.where(res >= p, out, np.int64(0))


def cell_neighbours(h):
    """The six (five for pentagons) cells at grid distance 1, as an (n, 6) array.

    A missing neighbour (the deleted direction of a pentagon) is returned as 0.
    """
    h = np.asarray(h, dtype=np.int64)
    face, c, res = _h3_to_face_ijk(h)
    lat, lng = cell_to_latlng(h)
    out = np.zeros((len(h), 6), dtype=np.int64)
    for k, d in enumerate(range(1, 7)):
        nc = _normalize(c + UNIT_VECS[d])
        x, y = _ijk_to_hex2d(nc)
        la, ln = _hex2d_to_geo(x, y, face, res, False)
        out[:, k] = latlng_to_cell(np.degrees(la), np.degrees(ln), res)
    out = np.where(out == h[:, None], 0, out)
    return out


def cell_to_string(h):
    return [format(int(x), "x") for x in np.asarray(h, dtype=np.int64)]
