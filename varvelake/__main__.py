import sys

from varvelake.cli import main

sys.exit(main())
