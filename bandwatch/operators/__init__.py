"""DataFrame-to-DataFrame operators of the alert engine. Each works unchanged on a batch
DataFrame and, where noted, on a streaming one."""
