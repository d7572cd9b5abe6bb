"""Streaming jobs over the listing feed, the staging log and the status polls.

These sources deliver late and duplicate rows, and late rows must not be dropped. The jobs therefore set no
watermark and use only aggregates that are insensitive to order and duplicates, such as min and max.
"""
