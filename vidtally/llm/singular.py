"""Singular values and right singular vectors of a small square matrix, accurate to the smallest ones.

Householder reflections make the matrix bidiagonal, shifted quotient-difference sweeps find its singular
values, and twisted factorisations give the vector that belongs to each of them."""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector u so that x - 2 u (u.x) has only its first entry left; zero if it already has."""
    u = x.copy()
    if not np.any(x[1:]):
        return np.zeros_like(x)
    u /= np.abs(x).max()
    u[0] += np.copysign(np.linalg.norm(u), u[0])
    return u / np.linalg.norm(u)


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal, and V with matrix = U B V' for orthogonal U and V."""
    a, d = matrix.astype(float), len(matrix)
    v = np.eye(d)
    for i in range(d):
        u = _reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(u, u @ a[i:, i:])
        if i < d - 2:
            u = _reflector(a[i, i + 1:])
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ u, u)
            v[:, i + 1:] -= 2 * np.outer(v[:, i + 1:] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _sweep(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float] | None:
    """One differential quotient-difference step; None if the shift exceeds the smallest eigenvalue."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = least = q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] > 0 else 0.0
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
        least = min(least, d)
    new_q[-1] = d
    return (new_q, new_e, least) if d >= 0 else None


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, in falling order."""
    found, blocks = [], [(diagonal ** 2, upper ** 2, 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        least = 0.0
        while len(q) > 1:
            small = e <= (10 * EPS) ** 2 * (q[:-1] + q[1:] + moved) + TINY
            if small[-1]:
                found.append(q[-1] + moved)
                q, e, least = q[:-1], e[:-1], 0.0
            elif small.any():
                cut = int(np.flatnonzero(small)[-1]) + 1
                blocks.append((q[:cut], e[:cut - 1], moved))
                q, e, least = q[cut:], e[cut:], 0.0
            else:
                for shift in (least * (1 - 1e-3), least / 4, 0.0):
                    if (done := _sweep(q, e, shift)) is not None:
                        break
                q, e, least = done
                moved += shift
        found.append(q[0] + moved)
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of B'B - value from the top and from the bottom, and how far each twist is from singular."""
    d, q, step = len(diagonal), diagonal ** 2, diagonal[:-1] * upper
    top, bottom = np.zeros(d), np.zeros(d)
    down, up = np.zeros(d), np.zeros(d)
    tiny = EPS * EPS * (q.max() + (upper ** 2).max(initial=0.0)) + TINY
    s = -value
    for i in range(d):
        top[i] = s
        if i < d - 1:
            pivot = s + q[i]
            pivot = pivot if abs(pivot) > tiny else tiny
            down[i] = step[i] / pivot
            s = s * upper[i] ** 2 / pivot - value
    p = q[-1] - value
    bottom[-1] = p
    for i in range(d - 2, -1, -1):
        pivot = upper[i] ** 2 + p
        pivot = pivot if abs(pivot) > tiny else tiny
        up[i] = step[i] / pivot
        p = p * q[i] / pivot - value
        bottom[i] = p
    return down, up, np.abs(top + bottom + value)


def _vector(down: np.ndarray, up: np.ndarray, twist: int) -> np.ndarray:
    z = np.zeros(len(down))
    z[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(twist, len(z) - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def right_vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of B'B, one column for each of ``values`` (falling, the largest ones of B'B).

    Vectors of nearly equal values are made orthogonal; each then starts at the twist that adds most."""
    found = np.zeros((len(diagonal), len(values)))
    for j, value in enumerate(values):
        near = found[:, :j][:, values[:j] - value < 1e-3 * value + TINY]
        down, up, gap = _twisted(diagonal, upper, value)
        best, length = None, 0.0
        for twist in np.argsort(gap, kind="stable"):
            z = _vector(down, up, int(twist))
            left = z - near @ (near.T @ z)
            size = np.linalg.norm(left)
            if size > length:
                best, length = left / size, size
            if length > 0.1:
                break
        best = best - near @ (near.T @ best)
        found[:, j] = best / np.linalg.norm(best)
    return found
