"""Jobs that write data: the order job and related table maintenance."""
