"""Streaming jobs that update results incrementally as data arrives.

Late-arriving orders must always be counted, so none of these jobs uses a watermark. State size is
bounded by the output grain instead: one row per day, month, customer or feed line.
"""
