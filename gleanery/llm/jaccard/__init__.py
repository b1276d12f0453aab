"""Exact Jaccard similarity self-join on word shingles, using relations between sets to avoid redundant computation.

See Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join", VLDB 2017.
"""
