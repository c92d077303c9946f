SELECT record_no, depth, magnitude,
       if(low = high, 9, len([i FOR i IN range(1, 20) IF low + i * ((high - low) / 20) < depth]))
           ::INT AS depth_bin
FROM (SELECT *, min(depth) OVER () AS low, max(depth) OVER () AS high FROM finite_quakes)
