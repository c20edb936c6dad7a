SELECT id, n_points, xmin, ymin, xmax, ymax, wraps FROM footprints
