"""DataFrame transformations.

Throughout, ``by`` lists the grouping columns that define a cohort, ``score`` names one numeric column,
``scores`` several, and ``key`` a unique column used as a tiebreaker. Null labels form their own
cohort, missing scores are never treated as zero, and undefined statistics are null.
"""
