"""Small single-machine brute-force versions of the operators, for tests only."""

import numpy as np


def dbscan_brute(ids, X, eps, min_samples, slack=1e-9):
    ids = list(ids)
    X = np.asarray(X, dtype=float)
    n = len(ids)
    D = np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(-1))
    near = D <= eps + slack
    core = near.sum(1) >= min_samples
    comp = -np.ones(n, dtype=int)
    order = sorted(range(n), key=lambda i: ids[i])
    c = 0
    mins = []
    for i in order:
        if core[i] and comp[i] < 0:
            stack = [i]
            comp[i] = c
            members = []
            while stack:
                j = stack.pop()
                members.append(j)
                for k in np.nonzero(near[j] & core)[0]:
                    if comp[k] < 0:
                        comp[k] = c
                        stack.append(k)
            mins.append(min(ids[m] for m in members))
            c += 1
    # components were discovered in id order, so numbering follows smallest core id
    labels = {}
    for i in range(n):
        if core[i]:
            labels[ids[i]] = int(comp[i])
        else:
            reach = [comp[k] for k in np.nonzero(near[i] & core)[0]]
            labels[ids[i]] = int(min(reach)) if reach else -1
    return labels, {ids[i]: bool(core[i]) for i in range(n)}


def dbcv_brute(ids, X, labels):
    """DBCV straight from its definition, with Kruskal ties by id pair."""
    ids = np.asarray(ids, dtype=object)
    X = np.asarray(X, dtype=float)
    labels = np.asarray(labels)
    n, d = X.shape
    clusters = sorted(c for c in set(labels.tolist()) if c >= 0)
    if len(clusters) < 2:
        return None
    core = np.zeros(n)
    internal = {}
    sparse = {}
    for c in clusters:
        idx = np.nonzero(labels == c)[0]
        m = len(idx)
        D = np.sqrt(((X[idx, None, :] - X[None, idx, :]) ** 2).sum(-1))
        with np.errstate(divide="ignore"):
            S = np.where(D > 0, D ** (-float(d)), 0.0)
        core[idx] = (S.sum(1) / (m - 1)) ** (-1.0 / d)
        W = np.maximum(D, np.maximum(core[idx][:, None], core[idx][None, :]))
        edges = sorted(
            (W[i, j], min(ids[idx[i]], ids[idx[j]]), max(ids[idx[i]], ids[idx[j]]), i, j)
            for i in range(m) for j in range(i + 1, m)
        )
        parent = list(range(m))

        def find(a):
            while parent[a] != a:
                parent[a] = parent[parent[a]]
                a = parent[a]
            return a

        tree = []
        for w, _, _, i, j in edges:
            ri, rj = find(i), find(j)
            if ri != rj:
                parent[ri] = rj
                tree.append((i, j, w))
        deg = np.zeros(m, dtype=int)
        for i, j, _ in tree:
            deg[i] += 1
            deg[j] += 1
        inner = set(np.nonzero(deg > 1)[0].tolist()) or set(range(m))
        inner_edges = [w for i, j, w in tree if i in inner and j in inner]
        sparse[c] = max(inner_edges) if inner_edges else max(w for _, _, w in tree)
        internal[c] = [idx[i] for i in sorted(inner)]
    score = 0.0
    for c in clusters:
        sep = np.inf
        for o in clusters:
            if o == c:
                continue
            a, b = internal[c], internal[o]
            D = np.sqrt(((X[a, None, :] - X[None, b, :]) ** 2).sum(-1))
            W = np.maximum(D, np.maximum(core[a][:, None], core[b][None, :]))
            sep = min(sep, W.min())
        v = (sep - sparse[c]) / max(sep, sparse[c])
        score += (labels == c).sum() / n * v
    return score


def knn_brute(ids, X, k):
    """The k nearest points of every point: self first, then (distance, id)."""
    ids = list(ids)
    X = np.asarray(X, dtype=float)
    out = {}
    for i, pid in enumerate(ids):
        d = np.sqrt(((X - X[i]) ** 2).sum(1))
        order = sorted(range(len(ids)), key=lambda j: (j != i, d[j], ids[j]))
        out[pid] = [(ids[j], float(d[j])) for j in order[:k]]
    return out
