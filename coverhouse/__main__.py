import sys

from coverhouse.cli import main

sys.exit(main())
