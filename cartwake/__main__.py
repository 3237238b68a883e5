import sys

from cartwake.cli import main

sys.exit(main())
