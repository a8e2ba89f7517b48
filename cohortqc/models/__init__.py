"""Models trained on variant calls: population structure, ancestry and missing call quality."""
