SELECT src, dst, weight FROM arcs WHERE src < dst
