"""Plain helpers that the tests compare with."""


def components(nodes, links):
    """The smallest node that each node reaches."""
    low = {n: n for n in nodes}

    def root(n):
        while low[n] != n:
            n = low[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        low[b] = a
    return {n: root(n) for n in nodes}
