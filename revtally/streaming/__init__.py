"""Tables maintained incrementally with Structured Streaming.

Sales data can arrive weeks late and must still be counted, so these streams use no watermark. Each
run processes the data that arrived since the previous run and then stops. The result matches a
batch job over all data seen so far, regardless of arrival order or where earlier runs stopped.
"""
