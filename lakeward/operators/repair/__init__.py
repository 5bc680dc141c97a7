"""Repair incomplete updates and deletes using data from their target table.

``lookup`` finds the rows that match a partial image. ``bulk`` repairs against the stored table
snapshot. ``serial`` is equivalent to processing dead letters one at a time; it splits them into
independent ``groups`` and passes those to ``replay``. ``suggestions`` supports manual review of
unmatched dead letters.
"""
