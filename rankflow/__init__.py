"""rankflow: damped link-rank analytics over large directed graphs, on Spark.

A graph arrives as adjacency text lines, as a crawled link table with its
declared pages, or as links derived from order and page tables.  The library
reports its size and out-degree statistics, ranks every node by synchronous
damped propagation along links until the ranks settle, saves and resumes rank
state in a plain text layout, and returns the highest-ranked nodes.

Everything is a DataFrame operator built from Spark's own functions; the only
Python-side loop is the step loop of the iterative rank run, which moves one
small row of statistics per step to the driver.
"""

from rankflow.operators.graph import LinkGraph
from rankflow.plans.iterate import RankRun, rank_until_settled

__all__ = ["LinkGraph", "RankRun", "rank_until_settled"]
