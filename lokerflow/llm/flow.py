"""Minimum-cost flow over a small graph: shortest paths by potentials, then all paths of that cost at once."""

from __future__ import annotations

from collections import defaultdict, deque
from heapq import heappop, heappush


class FlowGraph:
    """Directed arcs with capacity and a cost of 0 or more; ``send`` routes as much as fits, cheapest first.

    Every phase raises the potentials to the cost of the next cheapest path and
    fills all paths of that cost, so the number of phases depends on how many
    different costs there are, not on the size of the graph.
    """

    def __init__(self) -> None:
        self.arcs: list[list] = []  # [head, capacity left, cost]; arc i ^ 1 is the reverse of arc i
        self.out: dict = defaultdict(list)
        self.potential: dict = defaultdict(int)

    def add(self, tail, head, capacity: int, cost: int = 0) -> int:
        for a, b, room, price in ((tail, head, capacity, cost), (head, tail, 0, -cost)):
            self.out[a].append(len(self.arcs))
            self.arcs.append([b, room, price])
        return len(self.arcs) - 2

    def used(self, arc: int) -> int:
        return self.arcs[arc ^ 1][1]

    def _reach(self, source, sink) -> bool:
        """Raise the potentials so that every cheapest path to the sink costs nothing more."""
        best, done, heap, order = {source: 0}, {}, [(0, 0, source)], 0
        while heap:
            cost, _, node = heappop(heap)
            if node in done:
                continue
            done[node] = cost
            if node == sink:
                break
            for arc in self.out[node]:
                head, room, price = self.arcs[arc]
                if room and head not in done:
                    through = cost + price + self.potential[node] - self.potential[head]
                    if through < best.get(head, float("inf")):
                        best[head], order = through, order + 1
                        heappush(heap, (through, order, head))
        if sink not in done:
            return False
        for node in self.out:
            self.potential[node] += min(done.get(node, done[sink]), done[sink])
        return True

    def _levels(self, source) -> dict:
        """Distance in arcs from the source, over arcs with room that cost nothing more."""
        level, queue = {source: 0}, deque([source])
        while queue:
            node = queue.popleft()
            for arc in self.out[node]:
                head = self.arcs[arc][0]
                if head not in level and self._free(node, arc):
                    level[head] = level[node] + 1
                    queue.append(head)
        return level

    def _free(self, node, arc: int) -> bool:
        head, room, price = self.arcs[arc]
        return room > 0 and price + self.potential[node] == self.potential[head]

    def _fill(self, source, sink, level: dict) -> int:
        """Fill paths that go up one level with every arc, until none is left."""
        total, path, node = 0, [], source
        tried = dict.fromkeys(level, 0)  # arcs of each node that lead no further
        while True:
            if node == sink:
                amount = min(self.arcs[arc][1] for arc in path)
                for arc in path:
                    self.arcs[arc][1] -= amount
                    self.arcs[arc ^ 1][1] += amount
                total += amount
                # Go on from the first arc that is full now; those before it may carry more.
                full = next(i for i, arc in enumerate(path) if not self.arcs[arc][1])
                node = self.arcs[path[full] ^ 1][0]
                del path[full:]
            elif tried[node] < len(self.out[node]):
                arc = self.out[node][tried[node]]
                head = self.arcs[arc][0]
                if level.get(head) == level[node] + 1 and self._free(node, arc):
                    path.append(arc)
                    node = head
                else:
                    tried[node] += 1
            elif path:
                node = self.arcs[path.pop() ^ 1][0]
                tried[node] += 1
            else:
                return total

    def send(self, source, sink) -> int:
        total = 0
        while self._reach(source, sink):
            while sink in (level := self._levels(source)):
                total += self._fill(source, sink, level)
        return total
