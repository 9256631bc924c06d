"""Incremental and streaming maintenance of counts, follower indexes and common friends.

Results are kept in result tables, which hold the merged result after every batch together with
the ids of the merged batches. Running a batch again (after a restart, or by hand) changes
nothing, no state grows inside the stream itself, and late rows simply update old keys.
"""
