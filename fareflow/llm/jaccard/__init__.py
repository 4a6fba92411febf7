"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Based on Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017), whose two skipping
techniques are used here to distribute the join:

1. `shingles` orders all shingles from rare to common. Matching sets share several prefix shingles.
2. `screen` filters out documents whose prefix shingles rarely occur elsewhere, which is most of them.
3. `bundles` delta-encodes highly similar sets against one pivot set. Overlaps are computed for the
   pivot and derived incrementally for the other members.
4. `index` builds an inverted index from shingles to bundles, in blocks by set size, sorted by position.
   A probe stops scanning a block at the first entry that fails the positional filter.
5. `join` verifies the remaining candidate bundle pairs and finds the connected components.

There are no false negatives or false positives, barring a 56-bit hash collision between shingles of a pair.
"""
