"""Streaming job execution, and live tables maintained from the order topic and the stock feed.

Messages arrive up to a week late and none may be dropped, so a watermark cannot safely close a
window or expire a message ID. State is therefore stored in tables rather than in Spark's state
store. The tables are readable by other applications and need no executor memory.
"""
